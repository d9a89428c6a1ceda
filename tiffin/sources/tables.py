"""Scans and sinks: read tables with declared schemas, publish new versions.

Writes never delete anything. A table is replaced by writing a complete new
version into its own folder and then pointing the catalog entry at it, so a
reader sees either the old or the new version, a failed write leaves the old
one intact, and a rerun with the same input yields an identical table.
Appends add new files beside the existing ones.
"""

from __future__ import annotations

import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path for streaming table ``name``: one Parquet file or a folder of them.

    The last letter is written as a one-letter glob class, so the file stream
    source treats the path as a pattern: it then accepts a single
    ``<name>.parquet`` file as well as a folder of that name, and matches no
    other name.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (``SELECT *``).

    Parquet column pruning and filter pushdown still apply to whatever the
    caller selects and filters afterwards.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> SimpleNamespace:
    """Read several tables; the result has one attribute per table name."""
    return SimpleNamespace(**{name: load_table(spark, data_dir, name) for name in names})


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name."""
    return {name: load_table(spark, data_dir, name) for name in names}


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace (database) when it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{where}")


def replace_table(df: DataFrame, name: str, root: str, partition_by=()) -> str:
    """Publish ``df`` as the new version of catalog table ``name``.

    The rows are written to a fresh folder under ``root``; then the table entry
    is pointed at that folder, so readers see the old or the new version. Only
    when columns change is the entry dropped and created anew. Earlier
    versions' files are left where they are. Refuses to replace a managed
    table, whose drop would delete data this library did not write.
    Returns the folder of the new version.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(
            F.col("col_name") == "Type").select("data_type").first()
        if kind is not None and kind[0].strip().upper() == "MANAGED":
            raise ValueError(f"{name} is a managed table; not replacing it")
        if spark.table(name).dtypes == df.dtypes and not partition_by:
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
            spark.catalog.refreshTable(name)
            return version
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.catalog.createTable(name, path=version, source="parquet", schema=df.schema)
    return version


def append_table(df: DataFrame, location: str) -> str:
    """Add the rows of ``df`` to the Parquet table at ``location``.

    Duplicates are kept: the table is a bag. Append mode adds new, uniquely
    named part files and leaves the existing ones untouched.
    """
    df.write.format("parquet").mode("append").save(location)
    return location


def row_counts(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """``table_name, row_count`` for each (label, catalog table) pair, lazily."""
    parts = [spark.table(table).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count")
             for label, table in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rebuild_tables(tables: dict[str, DataFrame], namespace: str, root: str) -> DataFrame:
    """Replace each table in ``namespace`` with its declared types and all rows.

    Nothing is cleaned or deduplicated. The namespace is created if missing.
    Returns ``table_name, row_count`` read back from the written tables.
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    ensure_namespace(spark, namespace, f"{root.rstrip('/')}/{namespace}.db")
    for name, df in tables.items():
        schema = schemas.TABLES.get(name)
        typed = conform(df, schema) if schema is not None else df
        replace_table(typed, f"{namespace}.{name}", root)
    return row_counts(spark, [(name, f"{namespace}.{name}") for name in tables])
