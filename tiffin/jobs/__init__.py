"""Runnable jobs: one callable per analysis taking ``(spark, data_dir)``.

``data_dir`` is a folder holding one ``<table>.parquet`` per table. Each job
reads the tables its analysis needs, with their declared schemas, and returns
the analysis as a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.schemas import TABLES
from tiffin.sources.tables import load_table

Job = Callable[[SparkSession, str], DataFrame]


def on_tables(plan: Callable[..., DataFrame], **options) -> Job:
    """Turn an analysis whose parameters are named after tables into a job.

    Parameters named like a table (``purchases``, ``deliveries`` ...) are read
    from ``data_dir``; ``options`` fill the remaining ones.
    """
    names = [p for p in inspect.signature(plan).parameters if p in TABLES]

    @functools.wraps(plan)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tables = {name: load_table(spark, data_dir, name) for name in names}
        return plan(**tables, **options)

    return job
