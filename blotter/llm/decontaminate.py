"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` words (an item with fewer words
is one window), and a document holds an item if one of its windows occurs there
word for word.  Seen as a set of short word shingles, such a window is contained
whole, so it is enough to look for a single shingle of it: the one that is
rarest in the documents.  The join runs on those prefix shingles alone.  A
shingle's place in its window bounds where the window can lie in the document, and
a match is then verified word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import stored
from blotter.llm.words import find_words, portions
from blotter.session import ship_package

FILTER_BITS = 22  # the shared filter has 2 ** 22 cells (4 MB), however many shingles a benchmark has
SHINGLE = 5


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class ShingleFilter:
    """Which shingles may be wanted, by size, in a table of fixed size.

    It only spares the join rows that can't match: a fuller table lets more through.
    """

    def __init__(self, shingles: DataFrame):
        cell = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
        found = shingles.select("size", cell.alias("cell")).distinct().toArrow()
        self.sizes = sorted(set(found.column("size").to_pylist()))
        self.wanted = np.zeros(1 << FILTER_BITS, bool)
        self.wanted[found.column("cell").to_numpy()] = True

    def matches(self, words):
        """For each shingle size, the hashes and first words of the shingles that pass."""
        for size in self.sizes:
            hashes, at = words.shingles(size)
            keep = self.wanted[_cells(hashes)]
            yield size, hashes[keep], at[keep]


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every shingle of every item window: ``item_id, words, n_words, size, shift, shingle``.

    ``shift`` is the number of window words before the shingle.
    """

    def cut(batches):
        for batch in portions(batches):
            found = find_words(batch.column("text"))
            ids = batch.column("item_id").to_pylist()
            rows = []
            hashes = {}
            for n in range(1, SHINGLE + 1):
                hashes[n] = dict(zip(*(x.tolist() for x in found.shingles(n)[::-1])))
            for i, (a, b) in enumerate(zip(found.first, found.first[1:])):
                n = min(window, b - a)
                size = min(SHINGLE, n)
                for start in range(a, b - n + 1) if n else ():
                    words = found.joined(start, start + n)
                    rows += [(ids[i], words, n, size, s, hashes[size][start + s]) for s in range(n - size + 1)]
            ids, words, n, size, shift, values = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int32()),
                 pa.array(size, pa.int32()), pa.array(shift, pa.int32()),
                 pa.array(np.array(values, np.uint64).view(np.int64))],
                ["item_id", "words", "n_words", "size", "shift", "shingle"])

    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        cut, "item_id string, words string, n_words int, size int, shift int, shingle long")


def count_shingles(documents: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """How often the documents use each shingle that passes the filter: ``size, shingle, uses``."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        for batch in portions(batches):
            words = find_words(batch.column("text"))
            for size, hashes, _ in shared.value.matches(words):
                hashes, uses = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), size, np.int32)), pa.array(hashes.view(np.int64)), pa.array(uses)],
                    ["size", "shingle", "uses"])

    return (documents.select("text").mapInArrow(count, "size int, shingle long, uses long")
            .groupBy("size", "shingle").agg(F.sum("uses").alias("uses")))


def find_candidates(documents: DataFrame, prefixes: ShingleFilter, window: int) -> DataFrame:
    """One row per document: ``doc_id, row_hash, n_words`` and where a window may lie.

    A candidate has the shingle, its word number, and the words around it that a
    window could cover (``before`` of them precede the shingle).
    """
    shared = documents.sparkSession.sparkContext.broadcast(prefixes)
    candidate = "size int, shingle long, at int, before int, around string"

    def scan(batches):
        for batch in portions(batches):
            words = find_words(batch.column("text"))
            own = words.owners()
            found = [[] for _ in range(batch.num_rows)]
            for size, hashes, at in shared.value.matches(words):
                reach = window - size if size == SHINGLE else 0
                for h, a, i in zip(hashes.view(np.int64).tolist(), at.tolist(), own[at].tolist()):
                    low = max(a - reach, int(words.first[i]))
                    high = min(a + size + reach, int(words.first[i + 1]))
                    found[i].append({"size": size, "shingle": h, "at": a - int(words.first[i]), "before": a - low,
                                     "around": words.joined(low, high)})
            kind = pa.list_(pa.struct([("size", pa.int32()), ("shingle", pa.int64()), ("at", pa.int32()),
                                       ("before", pa.int32()), ("around", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(words.counts()), pa.array(found, kind)],
                ["doc_id", "row_hash", "n_words", "candidates"])

    return documents.select("doc_id", F.xxhash64("text").alias("row_hash"), "text").mapInArrow(
        scan, f"doc_id long, row_hash long, n_words long, candidates array<struct<{candidate}>>")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """For each document: ``doc_id, row_hash, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of an item window, and ``items``
    lists the ids (as sorted text) of the items with such a window.  Null texts have no
    words.  A null ``item_id`` still marks words but isn't listed, repeated items count
    once, and repeated documents each get their own row.
    """
    ship_package(documents.sparkSession)
    windows = stored(item_windows(benchmark, window), "item-windows")
    uses = count_shingles(documents, ShingleFilter(windows))
    prefixes = stored(
        windows.select("words", "n_words", "size", "shift", "shingle").distinct()
        .join(uses, ["size", "shingle"], "left")
        .groupBy("words", "n_words").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle",
                                                        "shift", "size")).alias("rarest"))
        .select("words", "n_words", "rarest.*"), "prefix-shingles")
    rows = stored(find_candidates(documents, ShingleFilter(prefixes), window), "window-candidates")

    skipped = F.col("before") - F.col("shift")  # words around the shingle before the window begins
    around = F.split("around", " ")
    hits = (rows.select("doc_id", "row_hash", F.explode("candidates").alias("c")).select("doc_id", "row_hash", "c.*")
            .join(prefixes, ["size", "shingle"])
            .where((skipped >= 0) & (F.size(around) >= skipped + F.col("n_words")))
            .where(F.array_join(F.slice(around, F.greatest(skipped, F.lit(0)) + 1, F.col("n_words")), " ")
                   == F.col("words"))
            .select("doc_id", "row_hash", "words", (F.col("at") - F.col("shift")).alias("start"), "n_words"))
    items = windows.select("words", "item_id").distinct()
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("stop")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, h: F.struct(F.greatest(s["end"], h["stop"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), h["stop"] - F.greatest(s["end"], h["start"]))).alias("n")))
    per_document = (hits.join(items, "words").groupBy("doc_id", "row_hash")
                    .agg(covered["n"].alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
                    .toDF("hit_id", "hit_hash", "n_hit", "items"))
    return (rows.join(per_document, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                      & (F.col("row_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "row_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(share: float = 0.05):
    """Whether at least ``share`` of a document's words, and one of them, come from a benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    found = (benchmark_overlap(documents, benchmark, window).where(is_contaminated())
             .select(F.col("doc_id").alias("hit_id"), F.col("row_hash").alias("hit_hash")))
    return documents.join(found, documents["doc_id"].eqNullSafe(found["hit_id"])
                          & (F.xxhash64(documents["text"]) == found["hit_hash"]), "left_anti")
