"""UTC calendar parts: independent of the session zone, right at day edges and before 1970."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.functions.time import hours_between, utc_day, utc_month, utc_year

UTC = dt.timezone.utc


def test_calendar_parts_at_edges(spark):
    stamps = [
        dt.datetime(2020, 3, 1, 0, 0, 0, tzinfo=UTC),
        dt.datetime(2020, 2, 29, 23, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
        dt.datetime(2022, 12, 31, 23, 30, tzinfo=UTC),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
        rows = df.select(
            utc_day(F.col("ts")).alias("d"), utc_month(F.col("ts")).alias("m"), utc_year(F.col("ts")).alias("y")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.d for r in rows] == [dt.date(2020, 3, 1), dt.date(2020, 2, 29), dt.date(1969, 12, 31), dt.date(2022, 12, 31)]
    assert [r.m for r in rows] == [dt.date(2020, 3, 1), dt.date(2020, 2, 1), dt.date(1969, 12, 1), dt.date(2022, 12, 1)]
    assert [r.y for r in rows] == [2020, 2020, 1969, 2022]


def test_hours_between(spark):
    a = dt.datetime(2020, 1, 1, 0, 0, tzinfo=UTC)
    b = dt.datetime(2020, 1, 3, 1, 30, tzinfo=UTC)
    df = spark.createDataFrame([(b, a)], "later timestamp, earlier timestamp")
    assert df.select(hours_between(F.col("later"), F.col("earlier"))).first()[0] == 49.5
