"""Value-level behaviour of the column helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlens.functions import (
    amount_text,
    leading_decimal,
    leading_integer,
    normalize_date_text,
    normalize_role,
    normalize_time_text,
    parse_sale_date,
    percent_label,
    trend_label,
    trim_ws,
    yoy_variance,
)
from fieldlens.sources.survey_feed import survey_feed_ingest


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_every_edge_whitespace(spark):
    got = one_col(spark, ["  K1\t\r", " a b ", None, "\r\n"], trim_ws)
    assert got == ["K1", "a b", None, ""]


def test_normalize_role(spark):
    got = one_col(spark, ["Salesman\r", " Management ", None, "BSM"], normalize_role)
    assert got == ["salesman", "management", "", "bsm"]


@pytest.mark.parametrize("text,expected", [
    ("12.5abc", 12.5), ("1,234.5", 1.0), ("1e3", 1000.0), (".5", 0.5), ("abc", 0.0),
    (None, 0.0), ("  -3.25 ", -3.25), ("3e3", 3000.0), ("", 0.0), ("1e", 1.0),
])
def test_leading_decimal(spark, text, expected):
    assert one_col(spark, [text], leading_decimal) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("7.9", 7), ("8/10", 8), ("11", 11), ("", 0), (None, 0), ("-2x", -2), ("n/a", 0),
])
def test_leading_integer(spark, text, expected):
    assert one_col(spark, [text], leading_integer) == [expected]


@pytest.mark.parametrize("cy,ly,expected", [
    ("150", "100", 50.0), ("5", "0", 0.0), ("5", None, 0.0), ("0", "80", -100.0),
    ("50", "-100", -150.0),
])
def test_yoy_variance(spark, cy, ly, expected):
    df = spark.createDataFrame([(cy, ly)], "cy string, ly string").select(
        F.col("cy").cast("decimal(18,2)").alias("cy"), F.col("ly").cast("decimal(18,2)").alias("ly"))
    assert df.select(yoy_variance("cy", "ly")).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize("cy,ly,label,trend", [
    ("100", "100", "+0.0%", "positive"), ("5", "0", "+0.0%", "positive"),
    ("138.75", "100", "+38.8%", "positive"), ("1001.50", "1000", "+0.2%", "positive"),
    ("7.42", "8.00", "-7.3%", "negative"), ("9996", "10000", "-0.0%", "negative"),
    ("50", "-100", "-150.0%", "negative"), ("-150", "-100", "+50.0%", "positive"),
    ("9999999999999999.99", "0.01", "+99999999999999999800.0%", "positive"),
])
def test_percent_label(spark, cy, ly, label, trend):
    df = spark.createDataFrame([(cy, ly)], "cy string, ly string").select(
        F.col("cy").cast("decimal(18,2)").alias("cy"), F.col("ly").cast("decimal(18,2)").alias("ly"))
    assert tuple(df.select(percent_label("cy", "ly"), trend_label("cy", "ly")).first()) == (label, trend)


@pytest.mark.parametrize("amount,text", [
    ("1234567.50", "1,234,567.5"), ("1000.00", "1,000"), ("-5.25", "-5.25"), ("0.00", "0"),
    ("999.99", "999.99"),
])
def test_amount_text(spark, amount, text):
    df = spark.createDataFrame([(amount,)], "a string").select(
        F.col("a").cast("decimal(18,2)").alias("a"))
    assert df.select(amount_text("a")).first()[0] == text


@pytest.mark.parametrize("raw,expected", [
    ("45000", "15 Mar 2023"), ("30001", "19 Feb 1982"), ("2024-01-05 00:00:00", "2024-01-05"),
    ("30000", "30000"), ("100000", "100000"), ("5/1/2024", "5/1/2024"), ("", ""), (None, ""),
    ("07 Jan 2025", "07 Jan 2025"), ("45000.75", "15 Mar 2023"),
])
def test_normalize_date_text(spark, raw, expected):
    assert one_col(spark, [raw], normalize_date_text) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("14:30:00", "14:30"), ("14:30:15", "14:30:15"), ("14:00", "14:00"), ("0", "00:00"),
    ("0.5", "12:00"), ("0.9999", "24:00"), ("45000.75", "18:00"), ("45000", "45000"),
    ("", ""), ("9:05:00", "9:05"), ("abc", "abc"),
])
def test_normalize_time_text(spark, raw, expected):
    assert one_col(spark, [raw], normalize_time_text) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("2025-03-04", dt.date(2025, 3, 4)), ("2025-03-04 00:00:00", dt.date(2025, 3, 4)),
    ("04/03/2025", dt.date(2025, 3, 4)), ("2025-02-30", None), ("N/A", None), ("", None),
    (None, None), ("2025-03-04 10:00:00", None), (" 2025-03-04", None),
])
def test_parse_sale_date(spark, raw, expected):
    assert one_col(spark, [raw], parse_sale_date) == [expected]


def test_dates_and_times_take_whole_values_only(spark):
    rows = spark.createDataFrame([("2025-01-01\r",), ("2025-01-01\n",), ("NaN",), ("Infinity",),
                                  ("0.5d",), ("0.5",)], "s string")
    got = rows.select(parse_sale_date("s"), normalize_time_text("s")).collect()
    assert [r[0] for r in got] == [None] * 6
    assert [r[1] for r in got] == ["2025-01-01\r", "2025-01-01\n", "NaN", "Infinity", "0.5d",
                                   "12:00"]


def test_survey_numbers_are_written_out(spark):
    # A made-up survey document.
    body = '[{"Time": 5e-05, "Date": 4.6e4, "Salesman": 12.50, "CustomerName": "1e3"}]'
    row = survey_feed_ingest(
        spark.createDataFrame([(1, body)], "doc_id long, body string")).first()
    assert (row.time_raw, row.date_raw, row.customer_name) == ("0.00005", "46000", "1e3")
