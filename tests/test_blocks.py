"""Single-operator jobs that SQL cannot state: round trips, unions and text rules."""

from __future__ import annotations

import collections

import pytest

from blotter.functions.incident import MISSING_TOKENS
from blotter.plans import blocks, mail
from tests import handmail
from tests.conftest import tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return tables_dir(request.param)


def as_multiset(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_csv_sink_round_trips_exactly(spark, folder):
    snap = blocks.snapshot(spark, folder)
    back = blocks.csv_sink(spark, folder)
    assert back.columns == snap.columns
    assert as_multiset(back.collect()) == as_multiset(snap.collect())


def test_csv_scan_reads_missing_tokens_as_null(spark, folder):
    snap = {r["feed_offset"]: r for r in blocks.snapshot(spark, folder).collect()}
    scanned = blocks.csv_scan(spark, folder).collect()
    assert len(scanned) == len(snap)
    for r in scanned:
        original = snap[int(r["feed_offset"])]
        for col in ("latitude", "longitude", "district", "block"):
            value = original[col]
            want = None if value is None or value in MISSING_TOKENS else value
            assert r[col] == want, (col, value)


def test_union_keeps_every_row_and_aligns_columns(spark, folder):
    snap_rows = blocks.snapshot(spark, folder).count()
    records = blocks.paged_json_source(spark, folder, max_rows=None).count()
    union = blocks.union_batches(spark, folder)
    assert union.count() == snap_rows + records
    assert {"feed_offset", "crawl_id", "seq"} <= set(union.columns)
    assert union.where("feed_offset IS NOT NULL AND crawl_id IS NOT NULL").count() == 0


def test_backfill_fills_only_missing_usable_rows(spark, folder):
    before = {r["feed_offset"]: r["location"] for r in blocks.snapshot(spark, folder).collect()}
    usable = {r["feed_offset"] for r in blocks.coordinate_filter(spark, folder).collect()}
    for r in blocks.conditional_backfill(spark, folder).collect():
        if before[r["feed_offset"]] is not None:
            assert r["location"] == before[r["feed_offset"]]
        elif r["feed_offset"] in usable:
            assert r["location"].startswith("POINT(")
        else:
            assert r["location"] is None


@pytest.fixture(scope="module")
def parsed(spark, folder):
    return {p: handmail.parse(c) for p, c in
            ((r["path"], r["content"]) for r in mail.mail_files(spark, folder).collect())}


RULES = {
    "strip_forward_headers": lambda b: handmail.FORWARDED.sub("", b),
    "strip_disclaimers": lambda b: _disclaimers(b),
    "strip_signature": lambda b: handmail._cut_signature(b),
    "strip_signoff": lambda b: handmail._cut_first(b, handmail.SIGNOFFS),
    "clean_email_body": lambda b: handmail.clean_steps(b)[-1],
}


def _disclaimers(body: str) -> str:
    for phrase in handmail.DISCLAIMERS:
        body = handmail._cut_first(body, [phrase])
    return body


@pytest.mark.parametrize("name", sorted(RULES))
def test_each_rule_alone_matches_hand_rule(spark, folder, parsed, name):
    got = {r["path"]: r["body"] for r in getattr(blocks, name)(spark, folder).collect()}
    want = {p: RULES[name](r["raw_body"] or "") for p, r in parsed.items() if r["reason"] is None}
    assert got == want


def test_window_arrays_match_hand_windows(spark, folder, parsed):
    got = {r["path"]: list(r["chunks"]) for r in blocks.sliding_window_chunks(spark, folder).collect()}
    for path, row in parsed.items():
        if row["reason"] is not None:
            continue
        body = handmail.clean_steps(row["raw_body"])[-1]
        if len(body) >= 10:
            assert got[path] == handmail.windows(body)
        else:
            assert path not in got
