"""Streaming queries: typed intake, running totals and landed lines.

Sources are folders of Parquet files read with a declared schema. Sinks are
chosen so that a restart can neither lose nor repeat rows:

* row outputs (accepted and quarantined inbox rows, landed order lines) use the
  file sink, whose commit log makes each batch's files visible exactly once;
* running totals use a stateful aggregation in update mode; each batch's
  changed totals are appended to a change log tagged with the batch id, and
  the current value of a key is the one from its latest batch. A batch that is
  replayed after a failure writes the same totals under the same id, so the
  replay changes nothing. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import delivered_flag
from tiffin.plans.lateness import flag_late_lines
from tiffin.plans.tables import accepted_rows, rejected_rows, type_inbox


def read_stream(spark: SparkSession, location: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, optionally only names matching ``file_glob``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


# --- Intake ------------------------------------------------------------------

def start_order_intake(inbox: DataFrame, order_lines_path: str, quarantine_path: str,
                       checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Type streamed inbox rows; append good ones to order lines, quarantine the rest.

    Two queries over the same source, each with its own checkpoint and an
    exactly-once file sink: accepted rows in the order-lines schema, rejected
    rows with their raw text. Together they hold every inbox row once.
    ``trigger`` defaults to processing everything available, then stopping.
    """
    typed = type_inbox(inbox)
    accepted = _trigger(accepted_rows(typed).writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", f"{checkpoint}/accepted"), trigger)
    rejected = _trigger(rejected_rows(typed).writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", f"{checkpoint}/rejected"), trigger)
    return [accepted.start(order_lines_path), rejected.start(quarantine_path)]


def start_landing(stream: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append streamed rows to the Parquet table at ``path`` exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(path)


# --- Running totals ------------------------------------------------------------

def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def start_running_totals(totals: DataFrame, changes_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, logging changed totals.

    The log starts with an empty file carrying the schema, so it can be read
    before the first batch arrives.
    """
    spark = totals.sparkSession
    empty = spark.createDataFrame([], totals.schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    empty.write.mode("append").parquet(changes_path)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_changes(changes_path)))
    return _trigger(writer, trigger).start()


def current_totals(spark: SparkSession, changes_path: str, keys: list[str],
                   snapshots_path: str | None = None) -> DataFrame:
    """The latest logged value of every key: a grouped pick by batch id.

    With ``snapshots_path`` (written by :func:`compact_totals`), only the
    newest snapshot and the changes logged after it are read; each batch's
    change files hold a single batch id, so Parquet statistics let the scan
    skip the older ones.
    """
    log = spark.read.parquet(changes_path)
    if snapshots_path is not None:
        snapshots = spark.read.parquet(snapshots_path)
        upto = snapshots.agg(F.max("batch_id")).scalar()
        log = (snapshots.where(F.col("batch_id") == upto)
               .unionByName(log.where(F.col("batch_id") > upto)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compact_totals(spark: SparkSession, changes_path: str, snapshots_path: str,
                   keys: list[str]) -> None:
    """Append the current totals to ``snapshots_path``, tagged with the latest
    batch id, so later reads can skip the change log up to that batch.

    Safe to run beside the stream: a batch replayed after the snapshot writes
    the same totals under its old id, which the snapshot already holds.
    """
    log = spark.read.parquet(changes_path)
    upto = log.agg(F.max("batch_id")).scalar()
    previous = snapshots_path if _has_rows(spark, snapshots_path) else None
    totals = current_totals(spark, changes_path, keys, previous)
    totals.withColumn("batch_id", upto).where(F.col("batch_id").isNotNull()) \
        .write.mode("append").parquet(snapshots_path)


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False


# --- Late lines -------------------------------------------------------------------

def start_late_line_flagging(lines: DataFrame, flagged_path: str, checkpoint: str,
                             delay_minutes: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Flag each streamed order line late or on time as it arrives.

    ``lines`` must be a file stream of order lines. Each micro-batch is
    flagged in arrival order, seeded with the newest order time of all earlier
    batches. Each batch's newest time is kept in a row of its own beside
    ``flagged_path``. Earlier rows are final, so a replayed batch writes the
    same rows again; each row carries its arrival file and row, and
    :func:`flagged_lines` drops replayed copies.
    """
    spark, newest_path = lines.sparkSession, f"{flagged_path.rstrip('/')}-newest"
    with_arrival = lines.select("*", "_metadata")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if _has_rows(spark, newest_path):
            earlier = spark.read.parquet(newest_path).where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        flagged = flag_late_lines(batch, delay_minutes, newest_before=earlier, keep_arrival=True)
        flagged.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(flagged_path)
        batch.agg(F.max("ordered_at").alias("newest"), F.lit(batch_id).cast("bigint").alias("batch_id")).coalesce(1) \
            .write.mode("append").parquet(newest_path)

    writer = (with_arrival.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return _trigger(writer, trigger).start()


def flagged_lines(spark: SparkSession, flagged_path: str) -> DataFrame:
    """The flagged lines written by :func:`start_late_line_flagging`, each once."""
    rows = spark.read.parquet(flagged_path).dropDuplicates(["arrival_file", "arrival_row"])
    return rows.select("order_id", "customer_id", "item_id", "ordered_at", "watermark", "late")


def units_by_hour_window(order_lines: DataFrame) -> DataFrame:
    """Rolls per one-hour event-time window: ``window_start, window_end, units``.

    No watermark is set, so a line that arrives late still updates its window;
    the state holds one counter per hour of the calendar, not per line.
    """
    windowed = (order_lines.where(F.col("ordered_at").isNotNull())
                .groupBy(F.window("ordered_at", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("units")))
    return windowed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "units")


def customer_spend_totals(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Running list-price spend per customer: ``user_id, total_spent``.

    ``products`` is a fixed (batch) table joined to each micro-batch.
    """
    priced = purchases.join(products.select("product_id", "price"), "product_id")
    return priced.groupBy("user_id").agg(F.sum("price").alias("total_spent"))


def driver_success_totals(deliveries: DataFrame) -> DataFrame:
    """Running per-driver row and success counts: ``driver_id, rows, successful``."""
    return deliveries.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delivered_flag("substring")).cast("bigint").alias("successful"))


def with_success_pct(totals: DataFrame) -> DataFrame:
    """Add ``success_pct`` = 100 * successful / rows to driver totals."""
    return totals.select("driver_id", "rows", "successful",
                         (F.lit(100.0) * F.col("successful") / F.col("rows")).alias("success_pct"))


UNITS_BY_HOUR_WINDOW_SQL = """
SELECT date_trunc('hour', ordered_at) AS window_start,
       date_trunc('hour', ordered_at) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(*) AS BIGINT) AS units
FROM order_lines WHERE ordered_at IS NOT NULL GROUP BY 1, 2
"""

DRIVER_SUCCESS_TOTALS_SQL = """
SELECT driver_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE cancellation IS NULL OR lower(cancellation) NOT LIKE '%cancel%') AS BIGINT)
         AS successful,
       100.0 * COUNT(*) FILTER (WHERE cancellation IS NULL OR lower(cancellation) NOT LIKE '%cancel%')
         / COUNT(*) AS success_pct
FROM deliveries GROUP BY driver_id
"""
