"""Standing tables and streams: files are added once, replaced files count anew, stops leave nothing."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from tests import seed
from tests.compare import normalise
from tiffin import schemas
from tiffin.jobs import standing, streams
from tiffin.plans import loyalty, points
from tiffin.plans.combinations import roll_combinations
from tiffin.sources.ledger import StandingTable, job_folder

D = dt.date


@pytest.fixture
def land(spark, tmp_path):
    """``land(table, rows)`` adds a file to a table of the folder ``land.folder``, or replaces its files."""
    def add(name, rows, mode="append"):
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode(mode).parquet(f"{tmp_path}/{name}.parquet")
    add.folder = str(tmp_path)
    return add


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def test_newcomers_are_appended_once(spark, land):
    land("purchases", seed.PURCHASES)
    land("newcomer_purchases", [(70, D(2020, 4, 9), 1), (70, D(2020, 4, 9), 1), (71, None, 2)])
    first = {r.purchase_month: tuple(r)[1:] for r in standing.append_newcomer_purchases(spark, land.folder).collect()}
    assert first[D(2020, 4, 1)] == (1, 2, 3) and first[None] == (0, 1, 1) and first[D(2019, 7, 1)] == (1, 0, 1)
    again = {r.purchase_month: tuple(r)[1:] for r in standing.append_newcomer_purchases(spark, land.folder).collect()}
    assert again == first
    land("newcomer_purchases", [(72, D(2020, 4, 30), 3)])
    more = {r.purchase_month: tuple(r)[1:] for r in standing.append_newcomer_purchases(spark, land.folder).collect()}
    assert more == first | {D(2020, 4, 1): (1, 3, 4)}


def test_a_stop_before_the_commit_leaves_no_rows(spark, land):
    land("purchases", seed.PURCHASES)
    table = StandingTable(spark, job_folder(spark, "test", land.folder, "purchases"))

    def stop(rows, batch):
        table.put(rows, "rows", batch)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.add(land.folder, "purchases", stop)
    assert table.read("rows", loyalty.PURCHASE_COLUMNS).count() == 0
    assert table.add(land.folder, "purchases") and not table.add(land.folder, "purchases")
    assert table.read("rows", loyalty.PURCHASE_COLUMNS).count() == len(seed.PURCHASES)


def test_points_ledger_equals_all_purchases_at_once(spark, land):
    chance = random.Random(3)
    # Made-up purchases over three months and no date, dealt to batches in any order; odd prices leave remainders.
    purchases = [(chance.randrange(5), chance.choice([None, D(2020, 1, 5), D(2020, 2, 6), D(2020, 3, 7)]), chance.randrange(1, 6))
                 for _ in range(240)]
    land("products", [(1, "soup", 7), (2, "bread", 3), (3, "cake", None), (4, "tea", -4)])
    land("point_rules", [(1, 10), (2, 2), (3, 5), (4, 3)])
    tables = [seed.frame(spark, "purchases", purchases)] + [
        spark.read.parquet(f"{land.folder}/{name}.parquet") for name in ("products", "point_rules")]
    for at in range(0, 240, 80):
        land("purchases", purchases[at:at + 80])
        report = standing.update_points_ledger(spark, land.folder)
        once = points.points_report(points.issued_by_month(points.monthly_spend(
            tables[0].limit(0).unionByName(seed.frame(spark, "purchases", purchases[:at + 80])), *tables[1:])))
        assert rows_of(report) == rows_of(once)
    assert rows_of(standing.update_points_ledger(spark, land.folder)) == rows_of(report)
    ledger = points.current_points(standing.points_ledger(spark, land.folder).read("points", points.POINTS))
    expected = loyalty.customer_product_points(*tables).na.fill(0, ["spend", "points"])
    assert rows_of(ledger) == rows_of(expected.select("user_id", "product_id", "spend", "points"))
    land("products", [(1, "soup", 700)], "overwrite")
    spend = sum(700 for _, _, product in purchases if product == 1)
    assert standing.update_points_ledger(spark, land.folder).agg({"points_issued": "sum"}).first()[0] <= spend // 10


@pytest.mark.parametrize("days", [1, 7, 30])
def test_stored_summaries_answer_any_range(spark, data_root, days):
    folder = f"{data_root}/sf0.01"
    purchases = spark.read.parquet(f"{folder}/purchases.parquet").where("purchase_date is not null").collect()
    buyers, sold = collections.defaultdict(set), collections.defaultdict(collections.Counter)
    for user, day, product in purchases:
        for later in range(days):
            buyers[day + dt.timedelta(later)].add(user)
            sold[day + dt.timedelta(later)][product] += product is not None
    found = standing.rolling_buyers(spark, folder).collect()
    assert {r.purchase_date for r in found} == {day for _, day, _ in purchases}
    for row in found:
        exact = len(buyers[row.purchase_date])
        assert abs(row[f"buyers_{days}_day" + "s" * (days > 1)] - exact) <= max(2, exact / 10)
        if days == 30:
            counts = sold[row.purchase_date]
            assert counts[row.top_product_30_days] >= max(counts.values()) - counts.total() / 100


def test_replaced_files_count_anew_and_added_files_once(spark, land):
    line = lambda hour: (1, 1, 1, None, None, dt.datetime(2022, 1, 1, hour))
    units = lambda: {r.window_start.hour: r.units for r in streams.stream_units_by_hour_window(spark, land.folder).collect()}
    land("order_lines", [line(1), line(1), line(2)])
    assert units() == {1: 2, 2: 1}
    land("order_lines", [line(2)])
    assert units() == {1: 2, 2: 2} == units()
    land("order_lines", [line(5)], "overwrite")
    assert units() == {5: 1}


def test_live_units_equal_a_replay_in_order_of_arrival(spark, land):
    chance, start = random.Random(9), dt.datetime(2024, 1, 1, 8)
    # Made-up feed: most lines arrive within minutes, some hours late, some before their order time, many in one second.
    feed = []
    for _ in range(600):
        ordered = start + dt.timedelta(minutes=chance.randrange(900))
        late = dt.timedelta(minutes=chance.choice([-5, 0, 1, 2, 3, 50, 61, 240]))
        feed.append((1, 1, 1, None, None, None if chance.random() < 0.02 else ordered, ordered + late))
    for part in (feed[400:], feed[:150], feed[150:400]):  # files don't arrive in order
        land("order_feed", part)
        found = {r.window_start: (r.units, r.late_units) for r in streams.stream_live_units_by_hour(spark, land.folder).collect()}
    expected, newest = collections.defaultdict(lambda: [0, 0]), None
    for _, lines in itertools.groupby(sorted(feed, key=lambda r: r[-1]), key=lambda r: r[-1]):
        times = [line[5] for line in lines if line[5]]
        for time in times:
            expected[time.replace(minute=0)][newest is not None and time < newest - dt.timedelta(hours=1)] += 1
        newest = max([newest, *times] if newest else times, default=newest)
    assert found == {hour: tuple(counts) for hour, counts in expected.items()}


def test_late_lines_merge_streamed_sessions(spark, land):
    line = lambda order, minute: (order, 7, 1, None, None, dt.datetime(2022, 1, 1, 12) + dt.timedelta(minutes=minute))
    found = lambda: sorted((r.session_start.minute, r.lines, r.orders) for r in streams.stream_order_sessions(spark, land.folder).collect())
    land("order_lines", [line(1, 0), line(1, 0), line(2, 45)])
    assert found() == [(0, 2, 1), (45, 1, 1)]
    land("order_lines", [line(3, 20)])
    assert found() == [(0, 4, 3)] == found()
    land("order_lines", [line(4, 75)])  # a full gap after the last line
    assert found() == [(0, 4, 3), (15, 1, 1)]


@pytest.mark.parametrize("min_share", [0.02, 0.2, 1.0])
def test_combinations_match_all_subsets(spark, min_share):
    chance = random.Random(4)
    # Made-up orders: item 1 is in nearly all, some repeat an item, some have none.
    orders = {k: [1] * (chance.random() < 0.95) + [chance.randrange(2, 12) for _ in range(chance.choice([0, 1, 2, 4, 6]))]
              for k in range(300)}
    rows = [(k, 1, item, None, None, None) for k, items in orders.items() for item in [*items, None]]
    baskets = [sorted(set(items)) for items in orders.values() if items]
    counts = collections.Counter(c for items in baskets for n in range(1, len(items) + 1) for c in itertools.combinations(items, n))
    expected = {}
    for items, n in counts.items():
        if len(items) > 1 and n / len(baskets) >= min_share:
            chance_of = 1.0
            for item in items:
                chance_of *= counts[item,] / len(baskets)
            expected[",".join(map(str, items))] = (n, n / len(baskets), pytest.approx(n / len(baskets) / chance_of))
    found = roll_combinations(seed.frame(spark, "order_lines", rows), min_share)
    assert {r.item_ids: tuple(r)[1:] for r in found.collect()} == expected
    assert roll_combinations(seed.frame(spark, "order_lines", []), min_share).collect() == []
