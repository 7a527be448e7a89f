"""Column expressions shared by every operator.  All are JVM-side built-ins."""

from vellum.functions.money import differs_by_more, exact_difference, line_amount, plain_decimal_text
from vellum.functions.parse import (
    parse_bigint,
    parse_decimal,
    parse_mdy_date,
    parse_utc_timestamp,
)
from vellum.functions.text import capture, trim_ws, upper_trim
from vellum.functions.time import midnight_utc, month_start, utc_date, week_monday

__all__ = [
    "capture",
    "differs_by_more",
    "exact_difference",
    "line_amount",
    "midnight_utc",
    "month_start",
    "parse_bigint",
    "parse_decimal",
    "parse_mdy_date",
    "parse_utc_timestamp",
    "plain_decimal_text",
    "trim_ws",
    "upper_trim",
    "utc_date",
    "week_monday",
]
