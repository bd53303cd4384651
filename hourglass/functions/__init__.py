"""Column expressions shared by the operators: all Spark built-ins, no UDFs."""

from hourglass.functions.columns import (
    before_month,
    blank_to_null,
    cents_to_dollars,
    local_wall_time,
    local_date,
    month_start,
    nonzero,
    on_or_after_month,
    one_per_key,
    quarter_start,
    ratio,
    salted_left_join,
    strip_ws,
    week_start,
    weekday_bucket,
)
from hourglass.functions.joins import dimension_join

__all__ = [
    "before_month", "blank_to_null", "cents_to_dollars", "dimension_join", "local_wall_time", "local_date", "month_start",
    "nonzero", "on_or_after_month", "one_per_key", "quarter_start", "ratio", "salted_left_join", "strip_ws", "week_start",
    "weekday_bucket",
]
