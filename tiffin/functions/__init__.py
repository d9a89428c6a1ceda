"""Column expressions for cleaning and classifying order and delivery text."""

from tiffin.functions.columns import (
    BLANK_EXCLUSIONS,
    BLANK_EXTRAS,
    CANCELLED_STATUSES,
    DELIVERED_RULES,
    add_years,
    cancelled_listed,
    cancelled_substring,
    clean_blanks,
    clean_distance,
    clean_duration,
    converts,
    delivered_flag,
    exact_distance,
    folded,
    hour_bucket,
    integer_divide,
    is_blank,
    minute_index,
    minutes_between,
    parse_id,
    parse_order_time,
    split_ids,
    text_in,
    weekday_name,
)

__all__ = [
    "BLANK_EXCLUSIONS", "BLANK_EXTRAS", "CANCELLED_STATUSES", "DELIVERED_RULES",
    "add_years", "cancelled_listed", "cancelled_substring", "clean_blanks",
    "clean_distance", "clean_duration", "converts", "delivered_flag", "exact_distance", "folded", "hour_bucket",
    "integer_divide", "is_blank", "minute_index", "minutes_between", "parse_id",
    "parse_order_time", "split_ids", "text_in", "weekday_name",
]
