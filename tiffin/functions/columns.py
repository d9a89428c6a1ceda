"""Column expressions that read messy operational text.

Every function returns a native Spark ``Column``, so the work stays inside
whole-stage code generation and runs on the executors. Nothing raises on bad
input: text that does not read becomes NULL, so one bad row never fails a job.

Text equality follows the order system's collation, which ignores letter case
and trailing spaces: ``'CANCELLATION '`` equals ``'cancellation'`` and ``' '``
equals ``''``. Leading spaces still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Cancellation statuses that mean "not delivered" when statuses are compared
#: as a list (case and trailing spaces ignored).
CANCELLED_STATUSES = ("cancellation", "customer cancellation")

#: Spellings of "no exclusions" once folded: empty text and a stored zero.
BLANK_EXCLUSIONS = ("", "0")

#: Spellings of "no extras" once folded: empty text, zero, NaN and NULL.
BLANK_EXTRAS = ("", "0", "nan", "null")

#: Names of the five definitions of "delivered" used across the analyses.
DELIVERED_RULES = ("not_in", "listed", "picked_up", "timed", "substring")

_DISTANCE_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_ID_TEXT = r"^ *-?[0-9]+ *\z"
_TIME_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: ColumnOrName) -> Column:
    """Text as the collation compares it: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def text_in(c: ColumnOrName, values) -> Column:
    """``c IN (values)`` under the case- and trailing-space-blind collation."""
    return folded(c).isin([v.lower().rstrip(" ") for v in values])


def clean_blanks(c: ColumnOrName, tokens=BLANK_EXTRAS) -> Column:
    """NULL when the text is NULL or folds to one of ``tokens``, else unchanged."""
    c = _col(c)
    return F.when(~text_in(c, tokens), c)


def is_blank(c: ColumnOrName, tokens) -> Column:
    """True when ``c`` is NULL or one of the blank spellings; never NULL."""
    c = _col(c)
    return c.isNull() | text_in(c, tokens)


def distance_text(c: ColumnOrName) -> Column:
    """Distance with units stripped: lower-cased, every 'km' removed, trimmed."""
    return F.trim(F.replace(F.lower(_col(c)), F.lit("km"), F.lit("")))


def exact_distance(c: ColumnOrName) -> Column:
    """Kilometres from text such as '20km', ' 8km ', '23.4 km', to the last digit.

    The type is ``decimal(38,18)``. Anything else ('NaN', '', 'far', '7kms') gives NULL.
    """
    text = distance_text(c)
    return F.when(text.rlike(_DISTANCE_TEXT), text.try_cast("decimal(38,18)"))


def clean_distance(c: ColumnOrName) -> Column:
    """:func:`exact_distance` rounded to ``decimal(9,2)``; NULL from 10,000,000 on."""
    return exact_distance(c).try_cast("decimal(9,2)")


def duration_text(c: ColumnOrName) -> Column:
    """The number part of a duration: when the text contains 'min' in any case,
    what precedes its first 'm' or 'M'; otherwise the whole text; trimmed."""
    c = _col(c)
    lower = F.lower(c)
    return F.trim(F.when(lower.contains("min"), F.substring_index(lower, "m", 1)).otherwise(c))


def clean_duration(c: ColumnOrName) -> Column:
    """Minutes as ``bigint`` from '32 minutes', '20 mins', '40', ' 9 Minutes'.

    The number must be an optional sign and digits within bigint range, else NULL.
    """
    text = duration_text(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def cancelled_listed(c: ColumnOrName) -> Column:
    """True when the status is one of :data:`CANCELLED_STATUSES`; NULL gives false."""
    return F.coalesce(text_in(c, CANCELLED_STATUSES), F.lit(False))


def cancelled_substring(c: ColumnOrName) -> Column:
    """True when the lower-cased status contains 'cancel'; NULL gives false."""
    return F.coalesce(F.lower(_col(c)).contains("cancel"), F.lit(False))


def delivered_flag(rule: str = "listed", cancellation: ColumnOrName = "cancellation",
                   picked_up_at: ColumnOrName = "picked_up_at",
                   duration: ColumnOrName = "duration") -> Column:
    """Whether a deliveries row counts as delivered, under one of five rules.

    ``not_in``     status present and not a listed cancellation (NULL is *not*
                   delivered, which undercounts)
    ``listed``     status NULL or not a listed cancellation
    ``picked_up``  pickup time present
    ``timed``      duration present
    ``substring``  status NULL or free of the word 'cancel'

    The result is never NULL.
    """
    status = _col(cancellation)
    if rule == "not_in":
        return status.isNotNull() & ~cancelled_listed(status)
    if rule == "listed":
        return ~cancelled_listed(status)
    if rule == "picked_up":
        return _col(picked_up_at).isNotNull()
    if rule == "timed":
        return _col(duration).isNotNull()
    if rule == "substring":
        return ~cancelled_substring(status)
    raise ValueError(f"unknown delivered rule {rule!r}; expected one of {DELIVERED_RULES}")


def hour_bucket(ts: ColumnOrName) -> Column:
    """Hour-of-day label such as '0-1' or '23-24'; '-' for a NULL time."""
    hour = F.hour(_col(ts))
    return F.coalesce(F.concat(hour.cast("string"), F.lit("-"), (hour + 1).cast("string")),
                      F.lit("-"))


def weekday_name(ts: ColumnOrName) -> Column:
    """Full English day name ('Monday' to 'Sunday') of a date or timestamp."""
    return F.date_format(F.to_date(_col(ts)), "EEEE")


def minute_index(ts: ColumnOrName) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp.

    Computed from calendar fields, so it never depends on the session zone.
    """
    ts = _col(ts)
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative allowed.

    Both ends are truncated to the minute first, so 13:23:46 to 13:53:03 is 30.
    """
    return minute_index(end) - minute_index(start)


def add_years(day: ColumnOrName, years: int = 1) -> Column:
    """The same calendar day ``years`` later; 29 February becomes 28 February."""
    return F.add_months(_col(day), 12 * years)


def integer_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` truncated toward zero as bigint; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0)))


def parse_id(c: ColumnOrName) -> Column:
    """Integer id from text with optional surrounding spaces and minus sign.

    Anything else ('x12', '2.0', '-', '', 'cust-7') or a value outside bigint
    range gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_ID_TEXT), F.trim(c).try_cast("bigint"))


def parse_order_time(c: ColumnOrName) -> Column:
    """Zone-less timestamp from month-first text 'MM-dd-yyyy HH:mm:ss'.

    Surrounding spaces are trimmed and runs of spaces count as one. Other
    layouts (day-first, ISO) and impossible dates such as 30 February give NULL.
    """
    text = F.regexp_replace(F.trim(_col(c)), " +", " ")
    day = F.try_to_date(F.substring(text, 1, 10), "MM-dd-yyyy")
    seconds = (F.substring(text, 12, 2).try_cast("int") * 3600
               + F.substring(text, 15, 2).try_cast("int") * 60
               + F.substring(text, 18, 2).try_cast("int"))
    stamp = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.when(text.rlike(_TIME_TEXT) & day.isNotNull(), stamp)


def converts(raw: ColumnOrName, parsed: Column) -> Column:
    """True when ``raw`` is NULL or its parsed value is present."""
    return _col(raw).isNull() | parsed.isNotNull()


def split_ids(c: ColumnOrName) -> Column:
    """Distinct integer ids of a comma-separated list such as '1, 5' or '2,6'.

    Each piece is trimmed; pieces that are not integers are ignored. A NULL
    list gives an empty array.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), ",")
    ids = F.transform(pieces, lambda p: F.when(F.trim(p).rlike(_INTEGER_TEXT),
                                               F.trim(p).try_cast("bigint")))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
