"""Each analysis against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tiffin.jobs import delivery as delivery_jobs
from tiffin.jobs import loyalty as loyalty_jobs
from tiffin.jobs import standing, streams as stream_jobs
from tiffin.jobs import tables as table_jobs
from tiffin.plans import delivery, lateness, loyalty, membership, points, sessions, tables, workload
from tiffin.streaming import queries as stream_queries


def _pairs(jobs, plans):
    return [(name, getattr(jobs, name), getattr(plans, f"{name.upper()}_SQL"))
            for name in dir(jobs) if hasattr(plans, f"{name.upper()}_SQL") and callable(getattr(jobs, name))]


CASES = (_pairs(loyalty_jobs, loyalty) + _pairs(delivery_jobs, delivery)
         + _pairs(loyalty_jobs, membership) + _pairs(delivery_jobs, workload)
         + _pairs(table_jobs, tables) + _pairs(table_jobs, table_jobs)
         + [("clean_deliveries", table_jobs.clean_deliveries, delivery.CLEAN_DELIVERIES_SQL),
            ("clean_order_lines", table_jobs.clean_order_lines, delivery.CLEAN_ORDER_LINES_SQL),
            ("order_summary", table_jobs.order_summary, delivery.ORDER_SUMMARY_SQL),
            ("ingest_order_inbox", stream_jobs.ingest_order_inbox, tables.INBOX_ACCEPTED_SQL),
            ("stream_customer_spend", stream_jobs.stream_customer_spend, loyalty.CUSTOMER_SPEND_SQL),
            ("stream_units_by_hour_window", stream_jobs.stream_units_by_hour_window,
             stream_queries.UNITS_BY_HOUR_WINDOW_SQL),
            ("stream_driver_success", stream_jobs.stream_driver_success,
             stream_queries.DRIVER_SUCCESS_TOTALS_SQL),
            ("stream_order_sessions", stream_jobs.stream_order_sessions, sessions.ORDER_SESSIONS_SQL),
            ("stream_live_units_by_hour", stream_jobs.stream_live_units_by_hour, lateness.LIVE_UNITS_BY_HOUR_SQL),
            ("append_newcomer_purchases", standing.append_newcomer_purchases, loyalty.APPEND_NEWCOMER_PURCHASES_SQL),
            ("update_points_ledger", standing.update_points_ledger, points.UPDATE_POINTS_LEDGER_SQL)])


def test_cases_cover_the_analyses():
    assert len(CASES) >= 65


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered=name == "product_popularity")
