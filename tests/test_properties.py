"""Property tests: the column readers against plain-Python statements of their rules,
on generated messy text (made up for the test)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tiffin import functions as tf

PIECES = ["1", "2", "3", "0", "9", "12", ".", ".5", "km", "KM", " km", "kms", " ", "  ", "min", "mins",
          " minutes", "MINS", "M", "m", "-", "+", "NaN", "nan", "null", "far", ",", ", ", "x", "\t"]
TEXT = st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def distance(text):
    if text is None:
        return None
    core = text.lower().replace("km", "").strip(" ")
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", core):
        return None
    value = Decimal(core).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if value < Decimal("10000000") else None


def duration(text):
    if text is None:
        return None
    lower = text.lower()
    core = (lower.split("m", 1)[0] if "min" in lower else text).strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", core):
        return None
    value = int(core)
    return value if -2 ** 63 <= value < 2 ** 63 else None


def ids(text):
    found = []
    for piece in (text or "").split(","):
        piece = piece.strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", piece) and int(piece) not in found:
            found.append(int(piece))
    return sorted(found)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_distance_and_duration_readers(spark, values):
    rows = one_column(spark, values).select(
        "c", tf.clean_distance("c").alias("km"), tf.clean_duration("c").alias("m")).collect()
    for r in rows:
        assert r.km == distance(r.c), r.c
        assert r.m == duration(r.c), r.c


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_id_lists(spark, values):
    rows = one_column(spark, values).select("c", tf.split_ids("c").alias("ids")).collect()
    for r in rows:
        assert sorted(r.ids) == ids(r.c), r.c


@SETTINGS
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)),
                          st.integers(min_value=-5000, max_value=5000)), min_size=1, max_size=40))
def test_minute_boundaries(spark, pairs):
    rows = [(a.replace(microsecond=0), (a + dt.timedelta(seconds=s)).replace(microsecond=0)) for a, s in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(tf.minutes_between("a", "b")).collect()]
    want = [int((b.replace(second=0) - a.replace(second=0)).total_seconds() // 60) for a, b in rows]
    assert got == want
