"""Standing tables that are added to, and progress that follows the source files.

A standing table is a folder of batches and a ledger of those that are committed. A batch is
written first, under a name that nothing reads, and its ledger entries follow as one file, so
it appears whole or not at all. The entries name the source files that the batch holds: a
rerun finds them there and adds only files that are new. What a stopped run leaves behind is never
read. One run at a time may add to a table.

A file that was replaced or removed can't be taken back out of totals. So each job records the
files it has worked on; when one of them has changed or is gone, :func:`job_folder` starts a
new folder, and the job builds its table anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import schemas
from tiffin.session import job_path
from tiffin.sources.tables import table_path

#: What identifies one state of a source file.
FILE = ["path", "modificationTime", "length"]
_FILE = "path string, modificationTime timestamp, length bigint"


def source_files(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """The files of some tables, with their time of change and size; no content is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load([table_path(data_dir, name) for name in names]).select(*FILE))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def job_folder(spark: SparkSession, job: str, data_dir: str, *names: str) -> str:
    """Where ``job`` keeps its table and progress for the source tables ``names``.

    The folder stays the same while files are only added; otherwise a new one begins.
    """
    root = job_path(spark, job, data_dir)
    now = source_files(spark, data_dir, *names)
    seen = _written(spark, f"{root}/files", f"{_FILE}, generation int")
    generation = seen.agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]
    known = seen.where(F.col("generation") == generation)
    if not known.join(now, FILE, "left_anti").isEmpty():
        generation, known = generation + 1, seen.limit(0)
    new = now.join(known, FILE, "left_anti")
    if not new.isEmpty():
        new.withColumn("generation", F.lit(generation)).coalesce(1).write.mode("append").parquet(f"{root}/files")
    return f"{root}/{generation}"


class StandingTable:
    """One or more tables that grow by batches of source files, each added once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def commits(self) -> DataFrame:
        """The ledger: one row per source file, with its table and the batch that holds it."""
        return _written(self.spark, f"{self.root}/commits", f"{_FILE}, source string, batch string")

    def add(self, data_dir: str, name: str, write: Callable[[DataFrame, str], None] | None = None) -> bool:
        """Add the rows of those files of table ``name`` that aren't in the ledger; tell if there were any.

        ``write(rows, batch)`` puts what it makes of the rows below ``root`` with :meth:`put`;
        by default they are kept as they are, as ``rows``. Batch names sort in the order of their commits.
        """
        done = self.commits()
        files = source_files(self.spark, data_dir, name).join(done, FILE, "left_anti").collect()  # names only
        if not files:
            return False
        batch = f"{done.select('batch').distinct().count():09d}-{uuid.uuid4().hex}"
        rows = self.spark.read.schema(schemas.TABLES[name]).parquet(*[file.path for file in files])
        (write or (lambda rows, batch: self.put(rows, "rows", batch)))(rows, batch)
        (self.spark.createDataFrame([(*file, name, batch) for file in files], f"{_FILE}, source string, batch string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/commits"))
        return True

    def put(self, df: DataFrame, part: str, batch: str) -> None:
        """Write a batch's share of table ``part``."""
        df.write.parquet(f"{self.root}/{part}/batch={batch}")

    def read(self, part: str, schema: str) -> DataFrame:
        """The committed rows of table ``part``, with their ``batch`` and ``source``."""
        rows = _written(self.spark, f"{self.root}/{part}", f"{schema}, batch string")
        return rows.join(self.commits().select("batch", "source").distinct(), "batch")
