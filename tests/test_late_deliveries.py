"""The live tables when edits and deliveries come late, and over many batches."""

from __future__ import annotations

import datetime as dt

from revlens.streaming import feed, jobs

SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, "
    "text string, date timestamp, ingested_at timestamp"
)


def day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def row(i, stars, written, arrived):
    return (i, "u", "b", stars, 0, 0, 0, "", day(written), day(arrived))


def test_late_edits_replace_and_late_files_count(spark, tmp_path):
    files = [
        [row("r1", 1.0, 0, 0), row("r2", 2.0, 10, 10)],
        [row("r1", 5.0, 0, 120)],  # an edit after four months
        [row("r3", 4.0, 117, 117), row("r1", 1.0, 0, 0)],  # three days behind, and an exact repeat
    ]
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        live = jobs.business_rating(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/job").first()
        assert (live["reviews"], round(live["mean_stars"], 6)) == [(2, 1.5), (2, 3.5), (3, 3.666667)][n]


def test_daily_counts_take_an_older_version_from_a_later_file_and_forget(spark, tmp_path):
    files = [
        [row("r1", 5.0, 0, 3)],
        [row("r1", 1.0, 0, 1), row("r1", 5.0, 0, 3)],  # an older version, and an exact repeat
        [row("r2", 2.0, 40, 40)],
        [row("r3", 2.0, 80, 80)],
    ]
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        daily = jobs.daily_reviews(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/job")
    assert sorted((r["day"].isoformat(), r["deliveries"], r["reviews"], r["mean_stars"]) for r in daily.collect()) == [
        ("2020-01-01", 2, 1, 3.0), ("2020-02-10", 1, 1, 2.0), ("2020-03-21", 1, 1, 2.0)
    ]
    # The first two reviews can have no more deliveries on time.
    state = spark.read.format("statestore").load(f"{tmp_path}/job/_checkpoint").select("key.review_id").collect()
    assert {r["review_id"] for r in state} <= {"r2", "r3"}


def test_sums_of_many_batches_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED_PARTS", 2)
    for n in range(7):
        rows = [row(f"r{n}", float(n % 5 + 1), n, n), row("r0", float(n % 5 + 1), 0, n)]  # r0 is edited each day
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        if n in (2, 6):  # the second run goes on from the first
            live = jobs.business_rating(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/job")
            stars = [float(i % 5 + 1) for i in [n, *range(1, n + 1)]]
            assert [tuple(r) for r in live.collect()] == [("b", n + 1, sum(stars) / len(stars))]
    parts = {"/".join(f.split("/")[-3:-1]) for f in live.inputFiles()}
    assert parts == {"level=2/batch=3", "level=1/batch=5", "level=0/batch=6"}


def test_a_version_at_another_business_moves_the_review(spark, tmp_path):
    files = [[row("r1", 1.0, 0, 0), row("r2", 2.0, 0, 0)], [("r1", "v", "c", 5.0, 0, 0, 0, "", day(0), day(1))]]
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    stream = feed.read_review_feed(spark, f"{tmp_path}/feed")
    ratings = jobs.business_rating(stream, f"{tmp_path}/ratings").collect()
    assert {tuple(r) for r in ratings} == {("b", 1, 2.0), ("c", 1, 5.0)}


def test_daily_counts_remember_deliveries_without_python(spark, tmp_path):
    spark.createDataFrame([row("r1", 5.0, 0, 3)], SCHEMA).write.parquet(f"{tmp_path}/feed")
    jobs.daily_reviews(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/job")
    assert [r["operatorName"] for r in spark.read.format("state-metadata").load(f"{tmp_path}/job/_checkpoint").collect()] == ["dedupe"]


def test_a_review_counts_for_each_of_its_reviewers(spark, tmp_path):
    for rows in [[row("r1", 1.0, 0, 0), row("r2", 2.0, 0, 0)], [("r1", "v", "b", 5.0, 0, 0, 0, "", day(0), day(1)), row("r2", 2.0, 0, 0)]]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    activity = jobs.reviewer_activity(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/job").collect()
    assert {(r["user_id"], r["reviews"]) for r in activity} == {("u", 2), ("v", 1)}


def test_streams_keep_their_state_in_no_more_partitions_than_cores(spark, tmp_path):
    spark.createDataFrame([row("r1", 5.0, 0, 3)], SCHEMA).write.parquet(f"{tmp_path}/feed")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    for job in (jobs.daily_reviews, jobs.ingest_reviews):
        job(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/{job.__name__}")
        state = spark.read.format("state-metadata").load(f"{tmp_path}/{job.__name__}/_checkpoint").first()
        assert state["numPartitions"] <= spark.sparkContext.defaultParallelism < int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_live_tables_take_no_texts_from_the_feed(spark, tmp_path, monkeypatch):
    taken, run = [], jobs._run_to_partials
    monkeypatch.setattr(jobs, "_run_to_partials", lambda stream, *args: taken.append(stream.columns) or run(stream, *args))
    spark.createDataFrame([row("r1", 5.0, 0, 3)], SCHEMA).write.parquet(f"{tmp_path}/feed")
    for job in (jobs.business_rating, jobs.reviewer_activity):
        assert job(feed.read_review_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/{job.__name__}").count() == 1
    assert len(taken) == 2 and all("text" not in columns for columns in taken)
