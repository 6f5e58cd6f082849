"""Delete passages that stood earlier in the corpus, line by line.

A passage is ``run`` lines in a row, or fewer if they have more than ``words`` words.
Each one is stored by its digest and its place.  Of equal digests the first place
stays, and the lines at all others go, so a longer match goes as a chain of
overlapping passages.

Every step is a grouped minimum or an equi-join with one row per key on one side:
a passage that stands in a third of all documents is never paired with itself.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import let, stored


ROW = ("row_id", "row_hash")


def _passages(text: Column, run: int, words: int) -> Column:
    """One struct per passage: its first and last line and its digest."""

    def cut(lines: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.trim(lines[i]) != "")
        return let(filled, lambda at: let(F.transform(at, lambda i: F.md5(F.trim(lines[i]))), lambda hashes: let(
            F.transform(at, lambda i: F.regexp_count(lines[i], F.lit(r"\S+"))), lambda counts: F.flatten(
                F.array(*[of_length(n, at, hashes, counts) for n in range(1, run + 1)])))))

    def of_length(n: int, at: Column, hashes: Column, counts: Column) -> Column:
        def counted(i: Column) -> Column:
            fits = i + n <= F.size(at)
            return fits if n == run else fits & (reduce(add, [F.get(counts, i + j) for j in range(n)]) > words)

        return F.transform(F.filter(F.transform(at, lambda _, i: i), counted), lambda i: F.struct(
            at[i].alias("start"), at[i + n - 1].alias("stop"),
            F.unhex(F.md5(F.array_join(F.slice(hashes, i + 1, n), ""))).alias("digest")))

    return let(F.split(text, "\n"), cut)


def _without(text: Column, gone: Column) -> Column:
    """The text less its lines in the given extents."""
    def rest(lines: Column) -> Column:
        dropped = F.flatten(F.transform(gone, lambda g: F.sequence(g["start"], g["stop"])))
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped), lambda i: lines[i])

    return F.array_join(let(F.split(text, "\n"), rest), "\n")


def drop_repeated_lines(documents: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """Delete every passage that occurs earlier; all columns are kept.

    A passage is ``run`` or more lines, or fewer with more than ``words`` words together.
    Earlier means at a smaller ``doc_id`` (null first), or further up in the same
    text.  Lines are compared without surrounding spaces; blank lines don't count,
    and go only with a passage around them.  Line ends are ``\\n``.  A text that loses all
    its lines becomes empty, a null text stays null, and a passage that repeats
    itself without a break shrinks to its first period.  Rows that share both
    ``doc_id`` and text are one place: each of them is treated alike.
    """
    row_hash = F.xxhash64("text")
    passages = stored(
        documents.select(F.col("doc_id").alias("row_id"), row_hash.alias("row_hash"),
                         F.explode(_passages(F.col("text"), run, words)).alias("p")).select(*ROW, "p.*"), "passages")
    place = F.struct(*ROW, "start")
    first = passages.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = (passages.join(first, "digest").where(place != F.col("first"))
            .groupBy(*ROW).agg(F.collect_set(F.struct("start", "stop")).alias("gone")))
    kept = F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(_without(F.col("d.text"), F.col("g.gone")))
    return (documents.alias("d")
            .join(gone.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.row_id"))
                  & (F.xxhash64("d.text") == F.col("g.row_hash")), "left")
            .select(*[kept.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns]))
