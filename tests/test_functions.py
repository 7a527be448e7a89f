"""Literal edge cases of the parsing, trimming and rendering expressions."""

import datetime as dt
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from vellum.functions import (
    differs_by_more,
    line_amount,
    midnight_utc,
    parse_bigint,
    parse_decimal,
    parse_mdy_date,
    parse_utc_timestamp,
    plain_decimal_text,
    trim_ws,
    upper_trim,
    utc_date,
    week_monday,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw", ["\t a@b.com \r\n", " a@b.com　", " a@b.com"])
def test_trim_strips_white_space_of_any_kind(spark, raw):
    assert one(spark, trim_ws, raw) == "a@b.com"


def test_upper_trim_keeps_inner_blanks(spark):
    assert one(spark, upper_trim, "  united kingdom \n") == "UNITED KINGDOM"


@pytest.mark.parametrize("raw", ["01/05/2024", "1/5/2024", " 1/5/2024\t"])
def test_month_day_year_dates(spark, raw):
    assert one(spark, parse_mdy_date, raw) == dt.date(2024, 1, 5)


@pytest.mark.parametrize("raw", ["02/30/2024", "2024-01-05", "", "n/a", "08/05/23", "1/5/02024", None])
def test_bad_dates_are_null(spark, raw):
    assert one(spark, parse_mdy_date, raw) is None


def test_timestamp_is_read_as_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2024-01-31T09:30:00",)], "v string").select(
            F.unix_seconds(parse_utc_timestamp(F.col("v"))).alias("s")
        ).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 1, 31, 9, 30, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "raw", ["2024-01-31T09:30:00Z", "2024-01-31 09:30:00", "2024-01-31T09:30:00.5", "2024-02-30T09:30:00", "2024-01-31T09:30:60"]
)
def test_other_timestamp_forms_are_null(spark, raw):
    assert one(spark, parse_utc_timestamp, raw) is None


@pytest.mark.parametrize("raw,want", [("3", 3), (" 3 ", 3), ("+3", 3), ("-2", -2), ("3.0", None), ("abc", None), ("", None)])
def test_integer_quantities(spark, raw, want):
    assert one(spark, parse_bigint, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [("12.50", Decimal("12.5")), (" 7 ", Decimal("7")), (".5", Decimal("0.5")), ("1,000", None), ("x", None), ("1e5", None)],
)
def test_plain_decimals(spark, raw, want):
    got = one(spark, parse_decimal, raw)
    assert (got is None and want is None) or got == want


@pytest.mark.parametrize("value,text", [("12.50", "12.5"), ("100", "100"), ("0", "0"), ("-2.5", "-2.5"), ("0.000000001", "0.000000001")])
def test_decimal_text_has_no_trailing_zeros(spark, value, text):
    assert one(spark, lambda c: plain_decimal_text(c.cast("decimal(38,9)")), value) == text


def test_line_amount_keeps_nine_decimals(spark):
    df = spark.createDataFrame([(3, "0.333333333")], "q bigint, p string")
    got = df.select(line_amount("q", F.col("p").cast("decimal(38,9)")).alias("a")).first()["a"]
    assert got == Decimal("0.999999999")


def test_utc_dates_and_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = df.select(utc_date("t").alias("d"), week_monday("t").alias("w")).first()
    assert row["d"] == dt.date(2024, 1, 7)
    assert row["w"] == dt.date(2024, 1, 1)


def test_midnight_utc(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    got = df.select(F.unix_seconds(midnight_utc("d")).alias("s")).first()["s"]
    assert got == int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())


def test_trailing_line_break_is_not_an_exact_timestamp(spark):
    assert one(spark, parse_utc_timestamp, "2024-01-31T09:30:00\n") is None


def test_a_timestamp_is_matched_against_its_pattern_only_once(spark):
    expression = str(parse_utc_timestamp("v")).lower()
    assert expression.count("rlike") == 1 and "regexp_extract" not in expression
    assert one(spark, parse_utc_timestamp, "2024-02-30T09:30:00") is None
    assert one(spark, lambda c: F.unix_seconds(parse_utc_timestamp(c)), "2024-12-31T23:58:59") == 1735689539


def test_invoice_name_rule_rejects_a_trailing_line_break(spark):
    from vellum.operators.documents import name_parts

    got = spark.createDataFrame([("invoice_O1_20240101.pdf\n",)], "v string").select(
        name_parts(F.col("v"))[0].alias("o")).first()["o"]
    assert got is None


def test_large_amounts_stay_exact(spark):
    rows = [(10**18, "10000000000"), (3, "10000000000.000000001"), (-7, "99999999999999999999999999.5"), (9, "-0.000000001"), (None, "1")]
    df = spark.createDataFrame(rows, "q long, p string").select(line_amount("q", F.col("p").cast("decimal(38,9)")).alias("a"))
    with localcontext() as exact:
        exact.prec = 60
        want = [None if q is None else q * Decimal(p) for q, p in rows]
    assert [r["a"] for r in df.collect()] == want


def test_differences_are_judged_exactly_at_any_size(spark):
    big = "99999999999999999999999999999"
    rows = [("2.000000001", "1"), ("2", "1"), ("-0.5", "0.5"), ("-0.6", "0.5"), (big, "-" + big), (big + ".5", big), (None, "1"), ("5", "7")]
    df = spark.createDataFrame(rows, "a string, b string").select(differs_by_more(F.col("a").cast("decimal(38,9)"), F.col("b").cast("decimal(38,9)"), 1).alias("d"))
    assert [r["d"] for r in df.collect()] == [True, False, False, True, True, False, None, True]
