"""Current reviews: the upsert is order-free and replay-safe; the monthly export replaces only its months."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from revlens.operators import current as C
from revlens.operators import exports as E

from revlens.plans import review_tables

from tests.helpers import assert_same, rows_of

SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, funny bigint, "
    "cool bigint, text string, date timestamp, ingested_at timestamp"
)


def _row(rid, stars, day, hour, text="t"):
    written = dt.datetime(2020, 1, day, 12)
    return (rid, "u1", "b1", stars, 0, 0, 0, text, written, written + dt.timedelta(hours=hour))


def test_upsert_keeps_latest_in_any_order_and_ignores_replays(spark):
    first = [_row("r1", 3.0, 1, 1), _row("r2", 4.0, 2, 1), _row("r2", 4.0, 2, 1)]
    second = [_row("r1", 5.0, 1, 30, "edited"), _row("r3", None, 3, 1)]
    expected = sorted([_row("r1", 5.0, 1, 30, "edited"), _row("r2", 4.0, 2, 1), _row("r3", None, 3, 1)])
    for order in ([first, second], [second, first], [first, second, first, second]):
        table = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp") + "/current"
        for batch in order:
            stored = C.upsert_current(spark, table, spark.createDataFrame(batch, SCHEMA))
        got = sorted(tuple(r) for r in stored.collect())
        assert [g[0] for g in got] == ["r1", "r2", "r3"]
        assert got == expected


def test_batch_rewrites_only_its_months(spark, tmp_path):
    table = f"{tmp_path}/current"
    written = dt.datetime(2020, 2, 3)
    feb = ("r9", "u2", "b2", 4.0, 1, 0, 0, "x", written, written)
    C.upsert_current(spark, table, spark.createDataFrame([_row("r1", 3.0, 1, 1), feb], SCHEMA))
    files = lambda month: {f.name for f in (tmp_path / "current" / f"written_month={month}").iterdir()}
    before = files(202001), files(202002)
    after = C.upsert_current(spark, table, spark.createDataFrame([_row("r1", 5.0, 1, 9)], SCHEMA))
    assert files(202002) == before[1] and files(202001) != before[0]
    assert {r.review_id: r.stars for r in after.collect()} == {"r1": 5.0, "r9": 4.0}


def test_history_places_late_versions_between_others(spark, tmp_path):
    batches = [[_row("r1", 1.0, 1, 1), _row("r1", 3.0, 1, 50)], [_row("r1", 2.0, 1, 20), _row("r1", 1.0, 1, 1), _row("r2", None, 2, 1)]]
    for batch in [*batches, batches[0]]:
        history = C.merge_history(spark, f"{tmp_path}/history", spark.createDataFrame(batch, SCHEMA))
    at = lambda day, hour: dt.datetime(2020, 1, day, 12) + dt.timedelta(hours=hour)
    got = sorted((r.review_id, r.version, r.stars, r.valid_from, r.valid_to) for r in history.collect())
    assert got == [
        ("r1", 1, 1.0, at(1, 1), at(1, 20)),
        ("r1", 2, 2.0, at(1, 20), at(1, 50)),
        ("r1", 3, 3.0, at(1, 50), None),
        ("r2", 1, None, at(2, 1), None),
    ]


def test_history_matches_reference_sql(spark, odd_dir):
    assert_same(review_tables.review_history(spark, odd_dir), odd_dir, review_tables.REVIEW_VERSION_PERIODS_SQL)


def test_current_reviews_picks_latest(spark):
    rows = [_row("r1", 1.0, 1, 1), _row("r1", 2.0, 1, 5), _row("r1", 2.0, 1, 5), _row("r2", 3.0, 2, 1)]
    got = {r.review_id: r.stars for r in C.current_reviews(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"r1": 2.0, "r2": 3.0}


def test_month_export_replaces_only_present_months(spark):
    out = tempfile.mkdtemp(prefix="run-export-", dir="/tmp") + "/by_month"
    jan = [_row("a", 1.0, 5, 1), _row("b", 2.0, 6, 1)]
    feb = [("c", "u2", "b2", 4.0, 1, 0, 0, "x", dt.datetime(2020, 2, 3), dt.datetime(2020, 2, 3, 1))]
    E.export_by_month(spark, spark.createDataFrame(jan + feb, SCHEMA), out)
    first = sorted(rows_of(spark.read.parquet(out)))
    again = sorted(rows_of(E.export_by_month(spark, spark.createDataFrame(jan + feb, SCHEMA), out)))
    assert first == again and len(first) == 3
    jan_only = [_row("a", 5.0, 5, 9)]
    after = E.export_by_month(spark, spark.createDataFrame(jan_only, SCHEMA), out)
    got = {r.review_id: (r.stars, r.year, r.month) for r in after.collect()}
    assert got == {"a": (5.0, 2020, 1), "c": (4.0, 2020, 2)}
    assert after.where(F.col("month") == 2).count() == 1
