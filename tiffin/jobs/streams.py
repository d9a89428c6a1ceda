"""Streaming jobs over a folder of tables.

Each job streams one table of ``data_dir`` as if its files were arriving,
processes everything available, stops, and returns the result read back from
its sink. Table and progress of a job stay in one folder per source under the
session's shared folder (``spark.checkpoint.dir``), so a later call adds what
has arrived since. If files that were read before have changed or are gone,
the job starts over in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import lateness, sessions
from tiffin.schemas import DELIVERIES, ORDER_FEED, ORDER_INBOX, ORDER_LINES, PURCHASES
from tiffin.sources.ledger import job_folder
from tiffin.sources.tables import load_table, stream_path
from tiffin.streaming import queries as sq


def _intake(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    root = job_folder(spark, name, data_dir, "order_inbox")
    inbox = sq.read_stream(spark, stream_path(data_dir, "order_inbox"), ORDER_INBOX,
                           max_files_per_trigger=max_files_per_trigger)
    sq.await_all(sq.start_order_intake(inbox, f"{root}/order_lines", f"{root}/quarantine",
                                       f"{root}/checkpoint"))
    return spark.read.schema(ORDER_LINES).parquet(f"{root}/order_lines")


def ingest_order_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the inbox, quarantine bad rows, append good rows to order lines.

    Runs the intake stream over everything in the inbox and returns the rows
    appended to the order-lines table. The checkpoint makes a stopped and
    restarted ingest append each inbox row exactly once.
    """
    return _intake(spark, data_dir, "inbox_ingest", None)


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The continuous inbox intake, one arriving file per micro-batch."""
    return _intake(spark, data_dir, "inbox_intake", 1)


def _running(spark: SparkSession, data_dir: str, name: str, totals: DataFrame, keys: list[str],
             *tables: str) -> DataFrame:
    root = job_folder(spark, name, data_dir, *tables)
    sq.await_all([sq.start_running_totals(totals, f"{root}/changes", f"{root}/checkpoint")])
    return sq.current_totals(spark, f"{root}/changes", keys)


def stream_units_by_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rolls per one-hour window of order time, late lines included."""
    lines = sq.read_stream(spark, stream_path(data_dir, "order_lines"), ORDER_LINES)
    return _running(spark, data_dir, "units_by_hour", sq.units_by_hour_window(lines), ["window_start"],
                    "order_lines")


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running list-price spend per customer as purchases stream in."""
    purchases = sq.read_stream(spark, stream_path(data_dir, "purchases"), PURCHASES)
    products = load_table(spark, data_dir, "products")
    return _running(spark, data_dir, "customer_spend", sq.customer_spend_totals(purchases, products), ["user_id"],
                    "purchases", "products")


def stream_driver_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-driver delivery rows, successful rows and success percentage."""
    deliveries = sq.read_stream(spark, stream_path(data_dir, "deliveries"), DELIVERIES)
    totals = _running(spark, data_dir, "driver_success", sq.driver_success_totals(deliveries), ["driver_id"],
                      "deliveries")
    return sq.with_success_pct(totals)


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering sessions from the order stream, late lines merging them as in a batch.

    The stream's state holds what each order adds to each half hour of its customer. A later
    call reads new lines only; sessions are put together from the state.
    """
    lines = sq.read_stream(spark, stream_path(data_dir, "order_lines"), ORDER_LINES)
    parts = _running(spark, data_dir, "sessions", sessions.session_parts(lines), sessions.PART, "order_lines")
    return sessions.merge_sessions(parts)


def stream_live_units_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rolls per hour without the lines that arrived too late, which are counted beside them."""
    feed = sq.read_stream(spark, stream_path(data_dir, "order_feed"), ORDER_FEED)
    arrivals = _running(spark, data_dir, "live_units", lateness.arrivals(feed), lateness.ARRIVAL, "order_feed")
    return lateness.live_units_by_hour(arrivals)


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines flagged late when their order time is more than an hour behind
    the newest order time among the lines that arrived before them.

    The lines are streamed and flagged batch by batch as they arrive; late
    lines are the ones left out of live counts.
    """
    root = job_folder(spark, "late_lines", data_dir, "order_lines")
    lines = sq.read_stream(spark, stream_path(data_dir, "order_lines"), ORDER_LINES)
    sq.await_all([sq.start_late_line_flagging(lines, f"{root}/flagged", f"{root}/checkpoint")])
    return sq.flagged_lines(spark, f"{root}/flagged")
