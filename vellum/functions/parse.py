"""Strict, NULL-on-failure parsing of raw landing text into typed values.

The landing extracts carry every value as text.  Each parser accepts exactly one textual
form and returns NULL for anything else, so a bad value never fails a load; the
data-quality checks report it instead.  A regex gate comes first because Spark's casts
are more lenient than the declared formats (``'1e5'`` casts to a decimal, ``'08/05/23'``
might be read with a two-digit year by other engines).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import _col, trim_ws

DECIMAL_TYPE = "decimal(38,9)"

MDY_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)\z"
# End anchors are \z: Java's $ would also accept a trailing line break.
SIGNED_DIGITS = r"^[+-]?\d+$"
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_mdy_date(c: Column | str) -> Column:
    """Month/day/year with one- or two-digit month and day and a four-digit year."""
    t = trim_ws(c)
    return F.when(t.rlike(MDY_DATE), F.try_to_date(t, "M/d/yyyy"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Exactly ``YYYY-MM-DDTHH:MM:SS`` read as UTC; a zone suffix, fraction or blank gives NULL.

    Built from the fields, which stand at fixed places, with an explicit UTC zone, so the result
    does not depend on the session time zone.
    """
    c = _col(c)

    def part(start: int, length: int = 2) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(ISO_SECONDS),
        F.try_make_timestamp(
            part(1, 4), part(6), part(9), part(12), part(15), part(18).cast("decimal(8,6)"), F.lit("UTC")
        ),
    )


def parse_bigint(c: Column | str) -> Column:
    """An optionally signed run of ASCII digits after trimming, else NULL ('3.0', 'abc')."""
    t = trim_ws(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal number after trimming as decimal(38,9), else NULL ('1,000', 'x', '1e5')."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(DECIMAL_TYPE))
