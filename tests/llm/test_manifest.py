"""The dataset manifest against a plain computation on small tables made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from blotter.llm.manifest import leaf_digest, prove_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def beside(levels, at):
    for level in levels[:-1]:
        first = at // 16 * 16
        yield "".join(level[first:at]), "".join(level[at + 1:first + 16])
        at //= 16


def test_leaves_tell_null_from_text(spark):
    df = spark.createDataFrame([(1, None, "é:"), (None, "-", "")], "doc_id long, source string, text string")
    got = df.select(leaf_digest([F.col("doc_id"), F.col("source"), F.col("text")])).collect()
    assert [r[0] for r in got] == [digest("1:1", "-", "3:é:"), digest("-", "1:-", "0:")]


def test_proofs_fold_into_the_root_as_a_plain_tree_does(spark):
    """One source spans two blocks; others have one row, or a null name."""
    rng = random.Random(2)
    rows = [(i, rng.choice(["big"] * 60 + ["é", "z", "", None]), digest(str(i)), digest(str(i - i % 3))) for i in range(4500)]
    rows += [(None, "one", "a", "a"), (7, "é", "b", "c"), (7, "é", "b", "c")]
    rng.shuffle(rows)
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0], r[2]))
        trees[name] = own, levels_of([r[2] for r in own])
    top, want = levels_of([trees[name][1][-1][0] for name in names]), []
    for k, (own, levels) in enumerate(trees.values()):
        for i, (doc_id, _, leaf, found) in enumerate(own):
            proof = [*beside(levels, i), *beside(top, k)]
            for before, after in proof:
                found = digest(before, found, after)
            want.append((doc_id, leaf, levels[-1][0], top[-1][0], [s for pair in proof for s in pair], found))
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").withColumn("text", F.lit(1))
    got = [tuple(r) for r in prove_documents(leaves).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert prove_documents(leaves.limit(0)).collect() == []
