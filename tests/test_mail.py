"""Mail jobs against plain-Python versions of their rules, file by file."""

from __future__ import annotations

import collections

import pytest

from blotter.plans import mail
from tests import handmail
from tests.conftest import tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def files(spark, scale):
    return {r["path"]: r["content"] for r in mail.mail_files(spark, tables_dir(scale)).collect()}


@pytest.fixture(scope="module")
def expected(files):
    return {p: handmail.parse(c) for p, c in files.items()}


def cleaned_expected(expected):
    out = {}
    for path, row in expected.items():
        if row["reason"] is None:
            body = handmail.clean_steps(row["raw_body"])[-1]
            if len(body) >= 10:
                out[path] = body
    return out


def test_maildir_text_decodes_every_file(spark, scale, files):
    got = {r["path"]: (r["text"], r["n_chars"]) for r in mail.maildir_text(spark, tables_dir(scale)).collect()}
    assert set(got) == set(files)
    for path, content in files.items():
        text = handmail.decode(content)
        assert got[path] == (text, len(text)), path


def test_email_table_matches_hand_parse(spark, scale, expected):
    got = {r["path"]: r for r in mail.email_table(spark, tables_dir(scale)).collect()}
    want = {p: r for p, r in expected.items() if r["reason"] is None}
    assert set(got) == set(want)
    for path, row in want.items():
        g = got[path]
        assert (g["Date"], g["From"], g["To"]) == (row["Date"], row["From"], row["To"]), path
        assert g["Body"] == handmail.collapse(row["raw_body"]), path


def test_parse_rejects_are_the_nested_multiparts(spark, scale, expected):
    got = {(r["path"], r["reason"]) for r in mail.email_parse_rejects(spark, tables_dir(scale)).collect()}
    assert got == {(p, r["reason"]) for p, r in expected.items() if r["reason"] is not None}


def test_clean_email_table_matches_hand_rules(spark, scale, expected):
    got = {r["path"]: r["Cleaned_Body"] for r in mail.clean_email_table(spark, tables_dir(scale)).collect()}
    want = cleaned_expected(expected)
    assert set(got) == set(want)
    for path, body in want.items():
        assert got[path] == body, path


def test_email_chunks_are_the_hand_windows(spark, scale, expected):
    rows = mail.email_chunks(spark, tables_dir(scale)).collect()
    got = collections.defaultdict(dict)
    for r in rows:
        got[r["path"]][r["chunk_index"]] = r["Chunks"]
    want = cleaned_expected(expected)
    assert set(got) == set(want)
    for path, body in want.items():
        windows = handmail.windows(body)
        assert [got[path][k] for k in sorted(got[path])] == windows, path
        assert sorted(got[path]) == list(range(len(windows)))


def test_token_counts_agree_with_chunks(spark, scale, expected):
    got = {r["path"]: r for r in mail.email_token_counts(spark, tables_dir(scale)).collect()}
    want = cleaned_expected(expected)
    assert set(got) == set(want)
    for path, body in want.items():
        n = len(body.split(" "))
        assert (got[path]["n_chars"], got[path]["n_tokens"], got[path]["n_chunks"]) == (
            len(body), n, len(handmail.windows(body))), path


def test_cleaning_rule_hits_count_changed_emails(spark, scale, expected):
    got = {r["rule"]: r["n_files"] for r in mail.cleaning_rule_hits(spark, tables_dir(scale)).collect()}
    rules = ["forward_headers", "disclaimers", "signature", "signoff", "whitespace"]
    want = dict.fromkeys([*rules, "short"], 0)
    for row in expected.values():
        if row["reason"] is not None:
            continue
        steps = handmail.clean_steps(row["raw_body"])
        for i, rule in enumerate(rules):
            want[rule] += steps[i + 1] != steps[i]
        want["short"] += len(steps[-1]) < 10
    assert got == want


def test_mailbox_summary_adds_up(spark, scale, expected):
    got = {r["mailbox"]: r.asDict() for r in mail.mailbox_chunk_summary(spark, tables_dir(scale)).collect()}
    want = collections.defaultdict(lambda: dict(n_files=0, n_rejected=0, n_emails=0, n_chunks=0, n_tokens=0))
    cleaned = cleaned_expected(expected)
    for path, row in expected.items():
        w = want[path.split("/")[1]]
        w["n_files"] += 1
        w["n_rejected"] += row["reason"] is not None
        if path in cleaned:
            w["n_emails"] += 1
            w["n_chunks"] += len(handmail.windows(cleaned[path]))
            w["n_tokens"] += len(cleaned[path].split(" "))
    assert {k: {c: v[c] for c in want[k]} for k, v in got.items()} == dict(want)


def test_chunk_quantiles_bound_the_window_sizes(spark, scale, expected):
    sizes = sorted(len(w.split(" ")) for body in cleaned_expected(expected).values()
                   for w in handmail.windows(body))
    got = {r["quantile"]: r["n_tokens"] for r in mail.chunk_token_quantiles(spark, tables_dir(scale)).collect()}
    assert got[1.0] == sizes[-1]
    for q, v in got.items():
        rank = sum(s <= v for s in sizes)
        assert rank >= q * len(sizes) - len(sizes) / 10000 - 1


def test_preview_cuts_bodies(spark, scale, expected):
    rows = mail.email_text_preview(spark, tables_dir(scale)).collect()
    want = sorted(p for p, r in expected.items() if r["reason"] is None)[:5]
    assert [r["path"] for r in rows] == want
    for r in rows:
        body = handmail.collapse(expected[r["path"]]["raw_body"])
        assert r["preview"] == body[:200] + "..."
        assert r["From"] == expected[r["path"]]["From"]
