"""Rebuilds are repeatable and never delete; audits report what they should."""

from __future__ import annotations

import os
import tempfile

from tests import seed
from tiffin.sources.tables import append_table, rebuild_tables, replace_table


def test_rebuild_twice_gives_identical_tables(spark):
    root = tempfile.mkdtemp()
    frames = {name: seed.frame(spark, name) for name in ("purchases", "products", "members")}
    first = {r.table_name: r.row_count for r in rebuild_tables(frames, "seed_ns", root).collect()}
    rows_before = sorted(spark.table("seed_ns.purchases").collect())
    second = {r.table_name: r.row_count for r in rebuild_tables(frames, "seed_ns", root).collect()}
    assert first == second == {"purchases": 13, "products": 3, "members": 2}
    assert sorted(spark.table("seed_ns.purchases").collect()) == rows_before
    assert len(os.listdir(f"{root}/seed_ns/purchases")) == 2


def test_replace_keeps_earlier_versions(spark):
    root = tempfile.mkdtemp()
    spark.sql("CREATE DATABASE IF NOT EXISTS seed_ns2")
    v1 = replace_table(seed.frame(spark, "products"), "seed_ns2.products", root)
    v2 = replace_table(seed.frame(spark, "products", [(9, "x", 1)]), "seed_ns2.products", root)
    assert os.path.isdir(v1) and os.path.isdir(v2)
    assert [r.product_id for r in spark.table("seed_ns2.products").collect()] == [9]


def test_append_keeps_duplicates(spark):
    location = tempfile.mkdtemp() + "/lines"
    append_table(seed.frame(spark, "menu"), location)
    append_table(seed.frame(spark, "menu"), location)
    assert spark.read.parquet(location).count() == 6
