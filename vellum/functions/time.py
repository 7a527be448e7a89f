"""Time-zone independent date helpers; every stored instant is read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import _col

_MICROS_PER_DAY = 86_400_000_000


def midnight_utc(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86_400))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_monday(ts: Column | str) -> Column:
    """The Monday (UTC) that starts the week of an instant."""
    return F.trunc(utc_date(ts), "week")


def month_start(d: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(d), "month")
