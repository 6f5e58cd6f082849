"""Streaming jobs give the batch jobs' results, also when the input lands in parts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.plans import feed as feed_jobs
from blotter.plans import mail, streams
from blotter.plans.incidents import snapshot
from blotter.operators import cleaning, feed, timeseries
from blotter.streaming.feed_upsert import FeedUpsertStream
from tests.conftest import tables_dir


def rows_by(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def split_into_parts(spark, source, order_col: str) -> tuple[str, str, str]:
    """Write ``source`` as two Parquet files (by ``order_col`` halves); return folder and both paths."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    mid = source.approxQuantile(order_col, [0.5], 0.0)[0]
    halves = []
    for name, cond in (("a", F.col(order_col) <= mid), ("b", F.col(order_col) > mid)):
        staging = tempfile.mkdtemp(prefix="stream-part-")
        source.where(cond).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        halves.append((os.path.join(staging, part), os.path.join(folder, f"part-{name}.parquet")))
    return folder, halves[0], halves[1]


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def test_feed_stream_equals_batch_upsert(spark, folder):
    streamed = rows_by(streams.feed_stream_upsert(spark, folder), "id")
    batch = rows_by(feed_jobs.incident_feed_upsert(spark, folder), "id")
    assert streamed == batch


def test_feed_stream_resumes_after_a_stop(spark, folder):
    pages = feed_jobs.feed_pages(spark, folder)
    watch, (a_src, a_dst), (b_src, b_dst) = split_into_parts(spark, pages, "request_id")
    state = tempfile.mkdtemp(prefix="feed-state-")
    os.link(a_src, a_dst)
    streams.feed_stream_upsert(spark, folder, state_dir=state, pages_path=watch)
    os.link(b_src, b_dst)
    resumed = rows_by(streams.feed_stream_upsert(spark, folder, state_dir=state, pages_path=watch), "id")
    again = rows_by(streams.feed_stream_upsert(spark, folder, state_dir=state, pages_path=watch), "id")
    batch = rows_by(feed_jobs.incident_feed_upsert(spark, folder), "id")
    assert resumed == batch
    assert again == batch


def test_theft_report_stream_equals_report_of_merged_table(spark, folder):
    got = [r.asDict() for r in streams.theft_report_stream(spark, folder).collect()]
    merged = feed_jobs.incident_feed_upsert(spark, folder)
    want = [r.asDict() for r in timeseries.rolling_report(merged).collect()]
    assert got == want


def test_mail_streams_equal_batch_jobs(spark, folder):
    clean = rows_by(streams.mail_stream_clean(spark, folder), "path")
    assert clean == rows_by(mail.clean_email_table(spark, folder), "path")
    chunks = rows_by(streams.mail_stream_chunks(spark, folder), "path", "chunk_index")
    assert chunks == rows_by(mail.email_chunks(spark, folder), "path", "chunk_index")


def test_mail_stream_resumes_without_repeats(spark, folder):
    files = mail.mail_files(spark, folder).withColumn("order", F.xxhash64("path"))
    watch, (a_src, a_dst), (b_src, b_dst) = split_into_parts(spark, files, "order")
    state = tempfile.mkdtemp(prefix="mail-state-")
    os.link(a_src, a_dst)
    first = streams.mail_stream_chunks(spark, folder, state_dir=state, files_path=watch)
    n_first = first.count()
    os.link(b_src, b_dst)
    resumed = streams.mail_stream_chunks(spark, folder, state_dir=state, files_path=watch)
    assert 0 < n_first < resumed.count()
    assert rows_by(resumed, "path", "chunk_index") == rows_by(mail.email_chunks(spark, folder), "path", "chunk_index")
    assert resumed.count() == resumed.select("path", "chunk_index").distinct().count()


def test_interrupted_writes_are_done_again(spark, folder):
    state = tempfile.mkdtemp(prefix="feed-state-")
    whole = feed_jobs.merged_incidents(spark, folder)
    for part in ("table/bucket=0", "staged/batch_id=0"):  # what a stop in the middle of a write leaves
        whole.limit(1).coalesce(1).write.parquet(f"{state}/{part}")
        os.remove(f"{state}/{part}/_SUCCESS")
    streamed = rows_by(streams.feed_stream_upsert(spark, folder, state_dir=state), "id")
    assert streamed == rows_by(feed_jobs.incident_feed_upsert(spark, folder), "id")


def response(crawl: int, request: int, offset: int, records: list[dict]) -> dict:
    return {"crawl_id": crawl, "request_id": request, "request_offset": offset, "status": 200, "body": json.dumps(records)}


def record(number: int, district: str, updated: str, category: str = "THEFT") -> dict:
    return {"id": str(number), "case_number": f"C{number}", "date": "2024-03-01T10:00:00.000", "primary_type": category,
            "district": district, "updated_on": f"{updated}.000", "latitude": "41.8", "longitude": "-87.6"}


def test_a_page_past_the_stop_that_comes_first_changes_nothing(spark, tmp_path):
    # Made-up responses: crawl 1 ends at offset 2, but a page past that end arrives before anything else.
    early = response(1, 1, 3, [record(1, "9", "2024-03-09T00:00:00"), record(250_000, "9", "2024-03-09T00:00:00")])
    pages = [early, response(1, 2, 0, [record(1, "7", "2024-03-05T00:00:00"), record(2, "7", "2024-03-05T00:00:00")]),
             response(1, 3, 2, []), response(2, 4, 0, [record(2, "8", "2024-03-06T00:00:00", "ARSON")])]
    schema = "crawl_id bigint, request_id bigint, request_offset bigint, status int, body string"
    start = spark.createDataFrame([response(0, 0, 0, [record(1, "5", "2024-03-02T00:00:00")])], schema)
    first = feed.feed_versions(feed.feed_records(start)).withColumn("from_feed", F.lit(0)).withColumn(
        "crawl_id", F.lit(None).cast("bigint"))
    stream = FeedUpsertStream(spark, str(tmp_path / "state"))
    stream.initialize(first)
    seen = []
    for batch_id, page in enumerate(pages):
        for _ in range(2):  # as after a stop before the batch was noted as done
            stream.process_batch(spark.createDataFrame([page], schema), batch_id)
        seen.append({r["id"]: int(r["district"]) for r in stream.table().collect()})
        report = timeseries.rolling_report_from_days(stream.daily_counts(batch_id)).collect()
        assert report == timeseries.rolling_report(stream.table()).collect()
    assert seen == [{1: 9, 250_000: 9}, {1: 9, 2: 7, 250_000: 9}, {1: 7, 2: 7}, {1: 7, 2: 8}]


def test_a_batch_leaves_other_id_ranges_alone(spark, tmp_path):
    versions = feed.snapshot_versions(spark.range(0, 500_000, 50_000).selectExpr(
        "id", "'A' case_number", "timestamp_ntz'2024-01-01' occurrence_date", "'THEFT' primary_type", "'1' district",
        "cast(41 as decimal(9,6)) latitude", "cast(-87 as decimal(9,6)) longitude", "'2024-01-02 00:00:00' updated_on"))
    history = feed_jobs.open_history(spark, str(tmp_path / "history"))
    history.create(versions)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "history/table").glob("*/*.parquet")}
    history.merge(versions.where("id = 100000").withColumn("updated_on", F.expr("timestamp_ntz'2024-02-02'")).withColumn("district", F.lit("2")))
    kept = {f: f.stat().st_mtime_ns for f in (tmp_path / "history/table").glob("*/*.parquet") if "bucket=1/" not in str(f)}
    assert len(kept) >= 4 and kept.items() <= files.items()
    assert history.rows().where("changed").count() == 11


def test_history_by_crawl_equals_the_full_build(spark, folder):
    crawls = spark.read.parquet(f"{folder}/feed_recrawls.parquet")
    whole = sorted(map(str, feed_jobs.incident_history(spark, folder).collect()))
    history = feed_jobs.open_history(spark, tempfile.mkdtemp(prefix="history-"))
    curated = cleaning.curated_incidents(snapshot(spark, folder), extra=("updated_on",))
    history.create(feed.snapshot_versions(curated))
    ids = sorted((r["crawl_id"] for r in crawls.select("crawl_id").distinct().collect()), reverse=True)
    for crawl in [*ids, ids[0]]:  # latest first, and one of them again
        feed_jobs.add_crawls(history, crawls.where(F.col("crawl_id") == crawl), rank=2)
    feed_jobs.add_crawls(history, feed_jobs.feed_pages(spark, folder))
    assert sorted(map(str, feed.states(history.rows()).collect())) == whole
