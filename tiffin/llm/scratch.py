"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from tiffin.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps then read the table instead of repeating the work, also after an executor
    is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Stop Python's search for cycles while a task fills a large memory of plain values.

    Each search would visit everything that the task remembers, though none of it is ever freed so.
    """
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def new_file(folder: str, name: str) -> tuple[str, fs.FileSystem, str]:
    """URI, file system and path of a file that no other attempt of a task writes."""
    uri = f"{folder}/{name}-{uuid.uuid4().hex}"
    system, path = file_at(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system, path


def file_at(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; a bare path is a local or mounted one."""
    return fs.FileSystem.from_uri(uri)
