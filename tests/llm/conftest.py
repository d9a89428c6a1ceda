"""Makes the package importable for Spark's Python workers, and builds small tables."""

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def table(spark):
    """``table(schema, rows)``: a DataFrame over several partitions."""
    return lambda schema, rows: spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture
def documents(spark, data_root):
    """The documents with nulls and repeated rows, as a DataFrame and as a list of rows."""
    df = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    return df, df.collect()
