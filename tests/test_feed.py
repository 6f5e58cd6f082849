"""Feed jobs against a plain-Python replay of the recorded crawls."""

from __future__ import annotations

import collections
import json

import pytest

from blotter.operators.feed import RECORD_COLUMNS
from blotter.plans import feed as jobs
from blotter.plans import incidents
from tests import handmail
from tests.conftest import tables_dir

SCALES = ["sf0.01", "odd"]


def text_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return v
    return v if isinstance(v, str) else json.dumps(v)


def hand_replay(pages) -> list[dict]:
    """Records of every crawl: 200 pages once per offset, up to the first empty page."""
    by_crawl = collections.defaultdict(dict)
    for p in sorted(pages, key=lambda p: p["request_id"]):
        if p["status"] == 200:
            by_crawl[p["crawl_id"]].setdefault(p["request_offset"], json.loads(p["body"]))
    out = []
    for crawl, by_offset in by_crawl.items():
        empty = [o for o, recs in by_offset.items() if not recs]
        stop = min(empty) if empty else None
        for offset, recs in by_offset.items():
            if stop is not None and offset >= stop:
                continue
            for pos, rec in enumerate(recs):
                out.append({"crawl_id": crawl, "seq": offset + pos, "raw": rec})
    return out


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def replay(spark, scale):
    return hand_replay([r.asDict() for r in jobs.feed_pages(spark, tables_dir(scale)).collect()])


def test_snapshot_rows_are_the_replayed_records(spark, scale, replay):
    got = {(r["crawl_id"], r["seq"]): r.asDict() for r in jobs.feed_snapshot_csv(spark, tables_dir(scale)).collect()}
    want = {(r["crawl_id"], r["seq"]): r["raw"] for r in replay if r["seq"] < 100_000}
    assert set(got) == set(want)
    for key, raw in want.items():
        row = got[key]
        for col in RECORD_COLUMNS:
            expected = text_value(raw.get(col))
            if isinstance(expected, (dict, list)):
                assert json.loads(row[col]) == expected, (key, col)
            else:
                assert row[col] == expected, (key, col)


def test_max_rows_caps_seq(spark, scale, replay):
    got = jobs.feed_snapshot_csv(spark, tables_dir(scale), max_rows=150).collect()
    assert sorted((r["crawl_id"], r["seq"]) for r in got) == sorted(
        (r["crawl_id"], r["seq"]) for r in replay if r["seq"] < 150)


def test_key_profile_counts_present_keys(spark, scale, replay):
    got = {r["key_name"]: r.asDict() for r in jobs.feed_key_profile(spark, tables_dir(scale)).collect()}
    present = collections.Counter(k for r in replay for k in r["raw"])
    crawls = collections.defaultdict(set)
    for r in replay:
        for k in r["raw"]:
            crawls[k].add(r["crawl_id"])
    assert set(got) == set(present)
    for k, n in present.items():
        assert got[k]["n_records"] == len(replay)
        assert got[k]["n_present"] == n
        assert got[k]["pct_present"] == pytest.approx(100 * n / len(replay))
        assert got[k]["n_crawls"] == len(crawls[k])


def test_rejects_and_versions_split_the_records(spark, scale, replay):
    rejects = {(r["crawl_id"], r["seq"]) for r in jobs.feed_record_rejects(spark, tables_dir(scale)).collect()}
    assert rejects <= {(r["crawl_id"], r["seq"]) for r in replay}
    for r in replay:
        rid = r["raw"].get("id")
        if not (isinstance(rid, str) and rid.strip().lstrip("+-").isdigit() and rid == rid.strip()):
            assert (r["crawl_id"], r["seq"]) in rejects


def test_upsert_keeps_latest_version_and_is_stable(spark, scale, replay):
    folder = tables_dir(scale)
    first = {r["id"]: r.asDict() for r in jobs.incident_feed_upsert(spark, folder).collect()}
    again = {r["id"]: r.asDict() for r in jobs.incident_feed_upsert(spark, folder).collect()}
    assert first == again
    curated = {r["id"] for r in incidents.curated_rows(spark, folder).collect()}
    assert curated <= set(first)
    rejects = {(r["crawl_id"], r["seq"]) for r in jobs.feed_record_rejects(spark, folder).collect()}
    valid_feed_ids = {int(r["raw"]["id"]) for r in replay if (r["crawl_id"], r["seq"]) not in rejects}
    assert set(first) == curated | valid_feed_ids


def test_revisions_cover_ids_with_feed_records(spark, scale, replay):
    got = {r["id"]: r for r in jobs.incident_revisions(spark, tables_dir(scale)).collect()}
    per_id = collections.Counter()
    for r in replay:
        rid = r["raw"].get("id")
        if isinstance(rid, str) and rid.lstrip("+-").isdigit():
            per_id[int(rid)] += 1
    assert set(got) == set(per_id)
    snap = collections.defaultdict(list)
    for r in jobs.snapshot(spark, tables_dir(scale)).collect():
        snap[r["id"]].append(r.asDict())
    feed_versions = collections.defaultdict(list)
    for r in replay:
        rid = r["raw"].get("id")
        if isinstance(rid, str) and rid.lstrip("+-").isdigit():
            feed_versions[int(rid)].append(r["raw"])
    for i, n in per_id.items():
        versions = snap[i] + feed_versions[i]
        stamps = [s for s in (parse_stamp(v.get("updated_on")) for v in versions) if s is not None]
        row = got[i]
        assert row["n_feed_records"] == n
        assert row["n_snapshot_rows"] == len(snap[i])
        assert row["first_updated_on"] == (min(stamps) if stamps else None)
        assert row["last_updated_on"] == (max(stamps) if stamps else None)
        assert row["district_changed"] == (len({district_code(v.get("district")) for v in versions}) > 1)
        categories = {None if v.get("primary_type") is None else v["primary_type"].upper() for v in versions}
        assert row["category_changed"] == (len(categories) > 1)


def parse_stamp(text):
    """The two timestamp shapes the feed writes; anything else is no time."""
    import datetime as dt

    for fmt in ("%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"):
        try:
            if text is not None and len(text) == (23 if "T" in fmt else 19):
                return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def district_code(text):
    """District as the curated table writes it: trimmed, digit codes without leading zeros."""
    if text is None:
        return None
    t = text.strip(handmail.WS_CHARS)
    if t in ("", "nan"):
        return None
    if t.isascii() and t.isdigit():
        return t.lstrip("0") or "0"
    return t
