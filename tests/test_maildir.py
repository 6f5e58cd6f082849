"""Listing and reading a mail tree: every file, hidden and empty ones included."""

from __future__ import annotations

import os
import tempfile

from blotter.plans.streams import land_maildir
from blotter.sources.maildir import list_files, maildir_text, note_arrivals, read_maildir


def make_tree(root: str) -> dict[str, bytes]:
    # Made-up mail files for the test, with awkward names and contents.
    files = {
        "alice/inbox/1.": b"From: a@example.com\r\n\r\nhello\r\n",
        "alice/_sent_mail/2.": b"To: b@example.com\n\nsent",
        "alice/.hidden": b"",
        "bob/notes/deep/er/3.": b"\xff\xfeSubject: broken bytes\n\nbody",
        "_top_level_file": b"x",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "carol", "empty_folder"), exist_ok=True)
    return files


def test_list_and_read_every_file(spark):
    root = tempfile.mkdtemp(prefix="maildir-")
    work = tempfile.mkdtemp(prefix="maildir-work-")
    files = make_tree(root)
    listed = {r["path"]: r["length"] for r in list_files(spark, root, f"{work}/list").collect()}
    assert listed == {k: len(v) for k, v in files.items()}
    rows = read_maildir(spark, root, f"{work}/read", partitions=3).collect()
    assert {r["path"]: bytes(r["content"]) for r in rows} == {f"maildir/{k}": v for k, v in files.items()}
    assert all(r["length"] == len(r["content"]) and r["modification_time"] is not None for r in rows)


def test_decoding_drops_bad_bytes(spark):
    root = tempfile.mkdtemp(prefix="maildir-")
    work = tempfile.mkdtemp(prefix="maildir-work-")
    make_tree(root)
    text = {r["path"]: r["text"] for r in maildir_text(read_maildir(spark, root, work)).collect()}
    assert text["maildir/bob/notes/deep/er/3."] == "Subject: broken bytes\n\nbody"
    assert text["maildir/alice/inbox/1."] == "From: a@example.com\n\nhello\n"
    assert text["maildir/alice/.hidden"] == ""


def test_decoding_runs_in_spark_and_keeps_real_replacement_characters(spark):
    # Made-up broken text: invalid bytes beside characters that decoding itself uses.
    content = "\ufffd\ue000b\r".encode() + b"\xf0\x9f\xff\n\xed\xa0\x80" + "\ue000\u20ac\r".encode()
    rows = maildir_text(spark.createDataFrame([("a", bytearray(content)), ("b", None)], "path string, content binary"))
    assert {r["path"]: r["text"] for r in rows.collect()} == {"a": "\ufffd\ue000b\n\ue000\u20ac\n", "b": None}
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()


def test_files_dropped_in_a_directory_appear_once(spark, tmp_path):
    # Made-up mail: a first lot, then a hidden file, one that can't be opened, and a run with nothing new.
    root, state = tmp_path / "tree", str(tmp_path / "state")
    make_tree(str(root))
    body = "From: c@example.com\n\nlong enough to be kept"
    (root / "bob/4.").write_text(body)
    first = land_maildir(spark, str(root), state)
    assert [r["path"] for r in first.clean_emails().collect()] == ["bob/4."]
    (root / "alice/_sent_mail/.5").write_text(body)
    note_arrivals(spark, str(root), f"{state}/arrivals")  # a run that stopped before it read anything
    (root / "bob/gone").write_text(body)
    note_arrivals(spark, str(root), f"{state}/arrivals")
    (root / "bob/gone").unlink()
    for _ in range(2):
        again = land_maildir(spark, str(root), state)
        assert sorted(r["path"] for r in again.clean_emails().collect()) == ["alice/_sent_mail/.5", "bob/4."]
        assert again.chunk_rows().count() == 2
        assert [tuple(r) for r in again.quarantine().collect()] == [("bob/gone", "unreadable")]
