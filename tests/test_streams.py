"""Streaming jobs: a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tests import seed
from tests.compare import normalise
from tiffin.jobs import streams as jobs
from tiffin import schemas
from tiffin.plans import loyalty
from tiffin.streaming import queries as sq

D = dt.date


def _write_batches(spark, folder, name, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/part-{i}")


def test_intake_restart_is_exactly_once(spark):
    inbox_dir, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up inbox lines: two good and one bad per file.
    files = [[(str(i), "7", "1", None, None, "01-04-2021 14:05:06"),
              (str(i), "7", "2", "", "1", "01-04-2021 14:05:06"),
              ("x" + str(i), "7", "2", None, None, "01-04-2021 14:05:06")] for i in range(4)]
    for i, rows in enumerate(files[:2]):
        spark.createDataFrame(rows, schemas.ORDER_INBOX).coalesce(1).write.parquet(f"{inbox_dir}/f{i}")

    def run():
        stream = sq.read_stream(spark, f"{inbox_dir}/*", schemas.ORDER_INBOX, max_files_per_trigger=1)
        sq.await_all(sq.start_order_intake(stream, f"{out}/lines", f"{out}/bad", f"{out}/ck"))

    run()
    run()
    for i, rows in enumerate(files[2:], start=2):
        spark.createDataFrame(rows, schemas.ORDER_INBOX).coalesce(1).write.parquet(f"{inbox_dir}/f{i}")
    run()
    lines = spark.read.schema(schemas.ORDER_LINES).parquet(f"{out}/lines")
    assert sorted((r.order_id, r.item_id) for r in lines.collect()) == [(i, j) for i in range(4) for j in (1, 2)]
    assert spark.read.parquet(f"{out}/bad").count() == 4


def test_running_spend_survives_restart(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    purchases = seed.PURCHASES
    for i in range(4):
        spark.createDataFrame(purchases[i * 4:(i + 1) * 4], schemas.PURCHASES).coalesce(1) \
            .write.parquet(f"{src}/b{i}")
    products = seed.frame(spark, "products")

    def run():
        stream = sq.read_stream(spark, f"{src}/*", schemas.PURCHASES, max_files_per_trigger=1)
        query = sq.start_running_totals(sq.customer_spend_totals(stream, products),
                                        f"{out}/changes", f"{out}/ck")
        sq.await_all([query])

    run()
    run()
    got = normalise(tuple(r) for r in sq.current_totals(spark, f"{out}/changes", ["user_id"]).collect())
    expected = normalise(tuple(r) for r in loyalty.customer_spend(seed.frame(spark, "purchases"),
                                                                  products).collect())
    assert got == expected
    assert os.path.isdir(f"{out}/ck")


def _late_by_brute_force(times, delay):
    newest, flags = None, []
    for t in times:
        flags.append(t is not None and newest is not None and t < newest - delay)
        if t is not None and (newest is None or t > newest):
            newest = t
    return flags


def test_late_lines_follow_arrival_order(spark, data_root):
    from tiffin.plans.lateness import flag_late_lines
    from tiffin.sources import load_table

    folder = tempfile.mkdtemp()
    # Made-up order lines, in arrival order, with some arriving late.
    base = dt.datetime(2021, 1, 1, 12, 0)
    minutes = [0, 10, 200, 20, None, 150, 139, 141, 300, 5]
    rows = [(i, 1, 1, None, None, None if m is None else base + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    spark.createDataFrame(rows, schemas.ORDER_LINES).coalesce(1).write.parquet(f"{folder}/order_lines.parquet")
    for block in (3, 1000):
        got = flag_late_lines(load_table(spark, folder, "order_lines"), delay_minutes=60, block_rows=block)
        flags = {r.order_id: r.late for r in got.collect()}
        times = [r[5] for r in rows]
        assert [flags[i] for i in range(len(rows))] == _late_by_brute_force(times, dt.timedelta(minutes=60))

    lines = load_table(spark, f"{data_root}/sf0.01", "order_lines")
    in_file_order = [r.ordered_at for r in lines.select("ordered_at", "_metadata.row_index")
                     .orderBy("row_index").collect()]
    expected = sum(_late_by_brute_force(in_file_order, dt.timedelta(minutes=60)))
    assert flag_late_lines(lines, block_rows=5000).where("late").count() == expected


def test_compacted_totals_match_the_full_log(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    products = seed.frame(spark, "products")

    def land(i, rows):
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(f"{src}/b{i}")

    def run():
        stream = sq.read_stream(spark, f"{src}/*", schemas.PURCHASES, max_files_per_trigger=1)
        sq.await_all([sq.start_running_totals(sq.customer_spend_totals(stream, products),
                                              f"{out}/changes", f"{out}/ck")])

    land(0, seed.PURCHASES[:6])
    land(1, seed.PURCHASES[6:10])
    run()
    sq.compact_totals(spark, f"{out}/changes", f"{out}/snapshots", ["user_id"])
    land(2, seed.PURCHASES[10:])
    run()
    sq.compact_totals(spark, f"{out}/changes", f"{out}/snapshots", ["user_id"])
    land(3, seed.PURCHASES[:2])
    run()
    full = normalise(tuple(r) for r in sq.current_totals(spark, f"{out}/changes", ["user_id"]).collect())
    compacted = normalise(tuple(r) for r in sq.current_totals(
        spark, f"{out}/changes", ["user_id"], f"{out}/snapshots").collect())
    expected = normalise(tuple(r) for r in loyalty.customer_spend(
        seed.frame(spark, "purchases", seed.PURCHASES + seed.PURCHASES[:2]), products).collect())
    assert full == compacted == expected


def test_streamed_late_flags_match_the_batch_rule(spark):
    from tiffin.plans.lateness import flag_late_lines

    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up order lines in three arriving files; some lines are late.
    base = dt.datetime(2021, 1, 1, 12, 0)
    files = [[0, 10, 200, 20], [None, 150, 139, 300], [141, 5, 300, 236]]
    order = 0
    for i, minutes in enumerate(files):
        rows = []
        for m in minutes:
            rows.append((order, 1, 1, None, None, None if m is None else base + dt.timedelta(minutes=m)))
            order += 1
        spark.createDataFrame(rows, schemas.ORDER_LINES).coalesce(1).write.parquet(f"{src}/f{i}")
        os.utime(f"{src}/f{i}", None)

    def run():
        stream = sq.read_stream(spark, f"{src}/*", schemas.ORDER_LINES, max_files_per_trigger=1)
        sq.await_all([sq.start_late_line_flagging(stream, f"{out}/flagged", f"{out}/ck")])

    run()
    run()
    streamed = {r.order_id: r.late for r in sq.flagged_lines(spark, f"{out}/flagged").collect()}
    batch = {r.order_id: r.late for r in flag_late_lines(
        spark.read.schema(schemas.ORDER_LINES).parquet(f"{src}/*")).collect()}
    assert streamed == batch
    times = [None if m is None else base + dt.timedelta(minutes=m) for minutes in files for m in minutes]
    assert [streamed[i] for i in range(len(times))] == _late_by_brute_force(times, dt.timedelta(minutes=60))


def test_registered_jobs_resume(spark, data_root, tmp_path):
    source = spark.read.schema(schemas.ORDER_INBOX).parquet(f"{data_root}/sf0.001/order_inbox.parquet").limit(60).cache()
    folder = str(tmp_path)
    counts = []
    for _ in range(2):
        source.coalesce(1).write.mode("append").parquet(f"{folder}/order_inbox.parquet")
        counts += [jobs.ingest_order_inbox(spark, folder).count(), jobs.ingest_order_inbox(spark, folder).count()]
    assert counts[0] == counts[1] > 0 and counts[2] == counts[3] == 2 * counts[0]
