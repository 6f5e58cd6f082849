"""Header, body and signature rules on small messages made up for the test."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import strip_signature
from blotter.operators.email import parse_emails
from tests import handmail

MESSAGES = {
    "envelope": ("From a@b.c Mon Jan 1\nDate: x\n\nbody\n", "From a@b.c Mon Jan 1\nDate: x\n\nbody\n"),
    "indented": (" To: a\nDate: x\n\nbody", " To: a\nDate: x\n\nbody"),
    "no name": (": text\nDate: x\n\nbody", ": text\nDate: x\n\nbody"),
    "forwarded file": ("Content-Type: message/rfc822\n\nTo: in\n\ninner", "To: in\n\ninner"),
    "attached first": ('Content-Type: multipart/mixed; boundary="q.+"\n\nintro\n--q.+\n'
                       "Content-Type: message/rfc822\n\nTo: in\n\ninner\n--q.+\nX: y\n\nlast\n--q.+--\n", "To: in\n\ninner"),
    "nested": ("Content-Type: multipart/mixed; boundary=a\n\n--a\nContent-Type: multipart/mixed; boundary=b\n\n--b\n\nx\n", None),
    "no delimiter": ("Content-Type: multipart/mixed; boundary=a\n\nplain", "plain"),
    "empty part": ("Content-Type: multipart/mixed; boundary=a\n\n--a\n--a--\n", ""),
    "folded": ("TO: a,\n\tb\n c\nto: second\n\nbody", "body"),
    "empty": ("", ""),
}


def test_bodies_and_rejects(spark):
    rows = [(f"maildir/m/{name}", bytearray(text, "utf-8")) for name, (text, _) in MESSAGES.items()]
    got = {r.path.split("/")[2]: r for r in parse_emails(spark.createDataFrame(rows, "path string, content binary")).collect()}
    for name, (text, body) in MESSAGES.items():
        want = handmail.parse(text.encode())
        assert got[name].raw_body == body == want["raw_body"], name
        assert (got[name].Date, got[name].To, got[name].reason) == (want["Date"], want["To"], want["reason"]), name


@pytest.mark.parametrize("text", [
    "", "a", "Hi\n--\nAnn", "Hi\n\nAnn", "Hi\n\nAnn Lee", "Hi --Ann\n", "Hi __x--y", "a\n \n\t\nb", "a b\n\n", "a\n\n\n",
    "\n\n", "a\n \t\n\tb\n", "x--y z", "------", "a -- b\n\n\nc", "a\n\n b", "one\n\ntwo\n\nthree\n", "end \n",
])
def test_signature_is_cut_where_the_rule_says(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(strip_signature("t")).first()[0]
    assert got == handmail._cut_signature(text)


def test_signature_rule_is_linear(spark):
    text = F.concat(F.lit("Hello"), F.repeat(F.lit("\n"), 100_000), F.lit("some words here"), F.repeat(F.lit("\n"), 100_000), F.lit("a b"))
    spark.range(1).select(strip_signature(text)).collect()
    began = time.time()
    assert len(spark.range(1).select(strip_signature(text)).first()[0]) == 200_023
    assert time.time() - began < 2
