"""The job catalog and the command line."""

from __future__ import annotations

from tiffin.__main__ import main
from tiffin.jobs.catalog import all_jobs


def test_catalog_lists_every_job():
    jobs = all_jobs()
    assert len(jobs) >= 76
    for name in ("customer_points", "driver_scorecard", "ingest_order_inbox", "stream_late_lines",
                 "approx_top_products", "product_copurchase_components"):
        assert name in jobs


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "customer_points" in capsys.readouterr().out
    out = str(tmp_path / "points")
    assert main(["run", "customer_points", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["user_id", "total_points"]
