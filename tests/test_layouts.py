"""Every job on other table layouts: folders of part files, and empty tables."""

from __future__ import annotations

import tempfile

import pytest

from tiffin import schemas
from tiffin.jobs.catalog import all_jobs
from tiffin.sources.tables import load_table

JOBS = sorted(all_jobs().items())


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The sf0.001 tables rewritten as folders of three part files each."""
    root = tempfile.mkdtemp()
    for name in schemas.TABLES:
        load_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def empty_tables(spark):
    root = tempfile.mkdtemp()
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_folder_layout_gives_the_same_rows(spark, data_root, folder_tables, name, job):
    assert job(spark, folder_tables).count() == job(spark, f"{data_root}/sf0.001").count()


def test_every_job_runs_on_empty_tables(spark, empty_tables):
    results = {name: job(spark, empty_tables).collect() for name, job in JOBS}
    assert results["items_ordered"][0].item_count == 0
    assert results["ordering_customers"][0].distinct_count == 0
    assert results["delivery_time_spread"][0].spread_minutes is None
    assert results["customer_spend"] == []
    assert results["stream_customer_spend"] == []
    assert sorted(r.row_count for r in results["rebuild_loyalty_tables"]) == [0] * 5
