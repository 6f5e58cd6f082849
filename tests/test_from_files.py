"""Jobs that start from files on disk, and the history of incidents, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from blotter.operators.feed import RECORD_COLUMNS, version_history
from blotter.plans import feed, mail
from tests.conftest import tables_dir


GOOD = {"id": "7", "date": "2024-05-01T10:00:00.000", "year": "2024", "arrest": "True", "domestic": "false",
        "district": "008", "block": ' 1 "A", ST\nREAR ', "latitude": " 41.5", "longitude": "-87.5", "ward": "NaN"}


def test_history_keeps_changes_in_order_of_revision(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [  # id, district, updated_on, from_feed, crawl_id, seq
        (1, "8", day[0], 0, None, None), (1, "8", day[1], 1, 1, 0), (1, "9", day[3], 1, 1, 1),
        (1, None, day[2], 2, 3, 0), (1, "5", day[3], 2, 2, 9), (1, "6", day[3], 2, 3, 1), (2, None, day[4], 0, None, None)]
    versions = spark.createDataFrame(
        [(i, d, u, f, c, s) for i, d, u, f, c, s in rows],
        "id bigint, district string, updated_on timestamp_ntz, from_feed int, crawl_id bigint, seq bigint"
    ).selectExpr("*", "'A' case_number", "null occurrence_date", "'THEFT' primary_type", "1 latitude", "2 longitude")
    got = version_history(versions).select("id", "district", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == [
        (1, "8", day[0], day[2]), (1, None, day[2], day[3]), (1, "6", day[3], None), (2, None, day[4], None)]


def test_history_ends_in_the_merged_table_when_there_is_no_later_crawl(spark, tmp_path):
    folder = tables_dir("sf0.001")
    for name in ("incident_snapshot", "feed_pages"):
        os.symlink(f"{folder}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{folder}/feed_recrawls.parquet").limit(0).write.parquet(f"{tmp_path}/feed_recrawls.parquet")
    columns = ["id", "case_number", "occurrence_date", "district", "latitude"]
    now = feed.incident_history(spark, str(tmp_path)).where("valid_to is null").select(*columns).collect()
    assert sorted(map(str, now)) == sorted(map(str, feed.merged_incidents(spark, folder).select(*columns).collect()))


def test_a_mail_directory_becomes_chunks(spark, tmp_path):
    root, out = tmp_path / "tree", str(tmp_path / "out")
    body = " ".join(f"word{i}" for i in range(500))
    files = {"a/_sent/1.": f"From: x@example.com\n\n{body}", "a/.hidden": "\nten letters or more", "empty": "",
             "b/2.": 'Content-Type: multipart/mixed; boundary="p"\n\n--p\nContent-Type: multipart/mixed; boundary="q"\n\n--q\n\nx\n'}
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    rows = mail.maildir_to_chunks(spark, str(root), output=out).collect()
    assert sorted((r["path"], r["chunk_index"]) for r in rows) == [("a/.hidden", 0), ("a/_sent/1.", 0), ("a/_sent/1.", 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/rejects").collect()] == [("b/2.", "nested multipart")]
