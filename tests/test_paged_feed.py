"""Fetching a paged feed, with made-up feeds that refuse, send short pages and end."""

from __future__ import annotations

import pytest

from blotter.operators.feed import feed_records

N = 47


def made_up_feed(refusals=None, serves=lambda offset: True):
    """``N`` records, at most 7 a page; ``refusals`` are sent before an offset's page, 403 where nothing is served."""
    left = {offset: list(statuses) for offset, statuses in (refusals or {}).items()}
    n = N

    def fetch(offset, limit):
        import json

        if left.get(offset):
            return left[offset].pop(0), None
        if not serves(offset):
            return 403, None
        return 200, json.dumps([{"id": str(i)} for i in range(offset, min(offset + limit, offset + 7, n))])

    return fetch


def ids(responses):
    return sorted(int(r["id"]) for r in feed_records(responses).collect())


def test_feeds_lead_to_csv_and_a_report_of_their_own(spark, tmp_path):
    """Two made-up feeds with the same ids: thefts in one, none in the other."""
    import json

    from blotter.plans.feed import live_crawls, live_feed_report

    def feed(category):
        def fetch(offset, limit):
            records = [{"id": str(i), "date": f"2025-01-{1 + i % 9:02d}T00:00:00.000", "updated_on": "2025-02-01T00:00:00.000",
                        "primary_type": category, "district": "008", "latitude": "1.5" if i else "91", "longitude": "2"} for i in range(25)]
            return 200, json.dumps(records[offset:offset + limit])
        return fetch

    responses = live_crawls(spark, {4: feed("THEFT"), 5: feed("ARSON")}, str(tmp_path / "crawls"), {4: 10, 5: 7}, at_once=2, wait=0)
    report = live_feed_report(spark, responses, str(tmp_path)).collect()
    assert {(r.crawl_id, r.district) for r in report} == {(4, "8")} and sum(r.daily_count for r in report) == 24
    (base,) = tmp_path.glob("report-*")
    assert spark.read.parquet(f"{base}/rejects").count() == 2
    assert spark.read.option("header", True).csv(f"{base}/snapshot_csv").count() == 50
