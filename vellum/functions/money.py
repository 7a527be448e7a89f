"""Exact decimal arithmetic on decimal(38,9) money values.

Spark widens decimal results and, past 38 digits of precision, silently drops scale:
``decimal(38,9) - decimal(38,9)`` is ``decimal(38,8)`` and a gap of 1.000000001 would
round to 1.  The operands are narrowed or taken apart first, so that every result is exact;
one too large for its type raises under ANSI mode instead of being rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import _col


def _fraction(c: Column) -> Column:
    """The part behind the decimal point, with the value's sign."""
    return (c % F.lit(1).cast("decimal(1,0)")).cast("decimal(10,9)")


def _whole(c: Column) -> Column:
    return (c - _fraction(c)).cast("decimal(29,0)")


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity * unit_price as an exact decimal(38,9); NULL if either is NULL.

    The price's whole part and its fraction are multiplied apart, so no digit is lost for any
    bigint quantity. A product that decimal(38,9) cannot hold raises (under ANSI mode).
    """
    quantity, price = _col(quantity).cast("decimal(19,0)"), _col(unit_price).cast("decimal(38,9)")
    whole, rest = quantity * _whole(price), quantity * _fraction(price)
    return F.when(rest == 0, whole.cast("decimal(38,9)")).otherwise((whole.cast("decimal(37,9)") + rest.cast("decimal(30,9)")).cast("decimal(38,9)"))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """a - b as an exact decimal(38,9)."""
    return _col(a).cast("decimal(37,9)") - _col(b).cast("decimal(37,9)")


def differs_by_more(a: Column | str, b: Column | str, tolerance: int) -> Column:
    """|a - b| > tolerance, exactly, for any two decimal(38,9) values; NULL when either is NULL."""
    a, b = _col(a).cast("decimal(38,9)"), _col(b).cast("decimal(38,9)")
    whole, rest = _whole(a) - _whole(b), _fraction(a) - _fraction(b)
    near = F.abs(whole) <= tolerance + 2
    return F.when(near, F.abs(whole.cast("decimal(18,0)") + rest) > tolerance).when(~near, F.lit(True))


def plain_decimal_text(c: Column | str) -> Column:
    """Render a decimal without trailing fraction zeros or a trailing point: 12.50 -> '12.5'."""
    s = _col(c).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)
