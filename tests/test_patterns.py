"""Incident series, the forecast and chunk search against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal

import pytest
from blotter.operators.search import search_chunks, write_term_index

SCHEMA = ("id bigint, primary_type string, district string, latitude decimal(9,6), longitude decimal(9,6), "
          "occurrence_date timestamp_ntz")
START = dt.datetime(2025, 3, 1)


def incidents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def series_of(rows, days=14):
    """Every pair compared: ``id: (series_id, n)`` of series with two incidents or more."""
    rows = [r for r in rows if r[1] and r[5]]
    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if (a[1].lower() == b[1].lower() and abs(a[3] - b[3]) <= Decimal("0.0009") and abs(a[4] - b[4]) <= Decimal("0.0012")
                    and abs(a[5] - b[5]) <= dt.timedelta(days=days)):
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    size = {g: sum(x == g for x in group.values()) for g in set(group.values())}
    return {k: (g, size[g]) for k, g in group.items() if size[g] > 1}


def test_search_scores_equal_a_plain_computation(spark, tmp_path):
    rng = random.Random(10)
    chunks = [(f"p{i // 3}", i % 3, " ".join(rng.choices(["Gas", "pipe-line", "über", "x1", "the", "RISK,", "of"], k=rng.randint(0, 12))))
              for i in range(60)]
    chunks += [("p0", 7, chunks[4][2]), ("a", 0, chunks[4][2])]
    write_term_index(spark.createDataFrame(chunks, "path string, chunk_index int, Chunks string"), str(tmp_path))
    terms = [[t.lower() for t in re.findall(r"[^\W_]+", c[2])] for c in chunks]
    mean = sum(map(len, terms)) / len(terms)
    want, queries = [], ["Risk gas risk", "ÜBER pipe", "absent", ""]
    for query in queries:
        scores = []
        for (path, at, _), own in zip(chunks, terms):
            score = 0.0
            for t in set(query.lower().split()) & set(own):
                df, tf = sum(t in o for o in terms), own.count(t)
                score += math.log(1 + (len(terms) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(own) / mean))
            if score:
                scores.append((-round(score, 9), path, at))
        want += [(query, i + 1, path, at, -score) for i, (score, path, at) in enumerate(sorted(scores)[:5])]
    got = [(r[0], r[1], r[2], r[3], round(r[4], 9)) for r in search_chunks(spark, str(tmp_path), [*queries, queries[0]], k=5).collect()]
    assert sorted(got) == sorted(want)
