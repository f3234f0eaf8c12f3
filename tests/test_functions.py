"""Column expressions: XML reading, hour boundaries, text forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightjar.functions import bool_to_text, hour_boundary_diff, local_time, norm_in, xml_first_value, xml_first_values

PATH = "/RequestParameter/Value"


def _xml(spark, text):
    return spark.createDataFrame([(text,)], "x string").select(
        xml_first_value(F.col("x"), PATH).alias("one"),
        *[c.alias(f"p{i}") for i, c in enumerate(xml_first_values(F.col("x"), ["/RequestParameter/PropertyName", PATH]))],
    ).collect()[0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("<RequestParameter><Value> a &amp; b </Value></RequestParameter>", " a & b "),
        ("<RequestParameter><Value>1</Value><Value>2</Value></RequestParameter>", "1"),
        ("<RequestParameter><Value><a>x</a><b>y</b></Value></RequestParameter>", "xy"),
        ("<RequestParameter><Value/></RequestParameter>", ""),
        ("<RequestParameter><PropertyName>p</PropertyName></RequestParameter>", None),
        ("<Other><Value>z</Value></Other>", None),
        ("", None),
        (None, None),
        ("<RequestParameter><Value>" + "v" * 300 + "</Value></RequestParameter>", "v" * 250),
    ],
)
def test_xml_first_value(spark, text, expected):
    row = _xml(spark, text)
    assert row.one == expected
    assert row.p1 == expected


def test_xml_property_and_value_from_one_parse(spark):
    row = _xml(spark, "<RequestParameter><PropertyName>Member</PropertyName><Value>G</Value></RequestParameter>")
    assert (row.p0, row.p1) == ("Member", "G")


def test_malformed_xml_fails(spark):
    with pytest.raises(Exception):
        _xml(spark, "<RequestParameter><Value>open</RequestParameter>")


@pytest.mark.parametrize(
    "start, end, hours",
    [
        ((0, 59), (13, 0), 13),
        ((0, 0), (12, 59), 12),
        ((1, 30), (0, 10), -1),
        ((23, 59), (0, 0), 1),
    ],
)
@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_hour_boundaries_ignore_session_zone(spark, start, end, hours, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        a = dt.datetime(2024, 3, 10, *start)
        b = dt.datetime(2024, 3, 10 if end >= start or hours < 0 else 11, *end)
        df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(hour_boundary_diff(F.col("a"), F.col("b"))).collect()[0][0] == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_time_drops_seconds_and_shifts(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 59, 59, 123),)], "t timestamp_ntz")
        row = df.select(local_time(F.col("t"), 10).alias("a"), local_time(F.col("t"), -2, True).alias("b")).collect()[0]
        assert row.a == dt.datetime(2024, 3, 10, 11, 59)
        assert row.b == dt.datetime(2024, 3, 9, 23, 59, 59, 123)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_forms(spark):
    df = spark.createDataFrame([(True, " Completed"), (False, "completed  "), (None, None)], "b boolean, s string")
    out = df.select(bool_to_text(F.col("b")), norm_in(F.col("s"), ["Completed"])).collect()
    assert [tuple(r) for r in out] == [("1", False), ("0", True), (None, None)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_day_filter_ignores_session_zone(spark, zone):
    from nightjar.functions import day_range

    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 10, 23, 59),), (dt.datetime(2025, 3, 11, 0, 0),), (dt.datetime(2025, 3, 11, 23, 59),),
         (dt.datetime(2025, 3, 12, 0, 0),)],
        "t timestamp_ntz",
    )
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted(r.t for r in df.where(day_range(F.col("t"), dt.date(2025, 3, 11))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2025, 3, 11, 0, 0), dt.datetime(2025, 3, 11, 23, 59)]
