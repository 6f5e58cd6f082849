"""Near-duplicate documents by SimHash, found through a generalised pigeonhole.

A document's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it.  If two fingerprints differ in at most ``distance`` bits
and the 64 bits are split into m parts with limits that add up to
``distance - m + 1``, then some part differs by no more than its own limit.  Bits
that vary together go into one part, and dynamic programming picks the limits
with the fewest expected candidates.  Each fingerprint then looks up its part
values, and all values within the part's limit, among the others' part values, and
every candidate is verified on all 64 bits.

Equal fingerprints are one node throughout.  Where very many different
fingerprints share a part value, pairing them would grow with the square of their
number.  They are linked through neighbouring points instead: two fingerprints are
within distance 2 exactly if both are within 1 of a common point, and only 65
fingerprints can be that near to a point.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.graph import connected
from blotter.llm.staging import stored
from blotter.session import ship_package

BITS = 64
CROWD = 64  # part values with more fingerprints than this are linked through points


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's ``shingle``-word runs, as a signed 64-bit integer.

    A-Z count as a-z; ASCII white space separates words.  A text with fewer words
    is one shingle, and a text without any has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), "<u8")
    times = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # bounded memory for any length
        part = hashes[i:i + (1 << 16)]
        times += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * times > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, row_hash, fp`` of every row; ``row_hash`` tells rows with one id apart."""
    ship_package(documents.sparkSession)

    def scan(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_hash"), pa.array(found, pa.int64())],
                                             ["doc_id", "row_hash", "fp"])

    return (documents.select("doc_id", F.xxhash64("text").alias("row_hash"), "text")
            .mapInArrow(scan, "doc_id long, row_hash long, fp long"))


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bit i and bit j set, for all i and j, summed on the executors."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fp").to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS)), pa.array(total.astype(np.int64).tolist())], ["bit", "times"])

    rows = (prints.select("fp").mapInArrow(count, "bit long, times array<long>")
            .select("bit", F.posexplode("times").alias("other", "times"))
            .groupBy("bit", "other").agg(F.sum("times").alias("times")).collect())
    table = np.zeros((BITS, BITS))
    for r in rows:
        table[r.bit, r.other] = r.times
    return table


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` near-equal groups, each grown by its most correlated bit."""
    left, groups = set(range(BITS)), []
    for size in [len(x) for x in np.array_split(range(BITS), parts)]:
        group = [max(sorted(left), key=lambda b: correlation[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: correlation[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def share_limits(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Limits from -1 (part unused) that add up to ``distance - parts + 1`` at the least total cost."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, limits) in best.items():
            for limit in range(-1, distance + 1):
                new = (total + (cost[limit] if limit >= 0 else 0.0), [*limits, limit])
                if used + limit not in step or new < step[used + limit]:
                    step[used + limit] = new
        best = step
    return best[distance - len(costs) + 1]


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts (bits, limit) with the fewest expected lookups and candidates for ``n`` fingerprints."""
    share = together / max(n, 1)
    ones = share.diagonal()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    correlation = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(correlation, parts)
        costs = []
        for group in groups:
            apart = np.array([1.0])  # chance that two fingerprints differ in 0, 1, .. bits of the group
            for p in ones[group]:
                apart = np.convolve(apart, [1 - 2 * p * (1 - p), 2 * p * (1 - p)])
            costs.append([n * sum(comb(len(group), r) for r in range(t + 1)) + n * n / 2 * apart[:t + 1].sum()
                          for t in range(min(distance, len(group)) + 1)])
        total, limits = share_limits(costs, distance)
        plans.append((total, [(g, t) for g, t in zip(groups, limits) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def flips(bits, most: int) -> list[int]:
    """All masks of up to ``most`` of the bits, as signed 64-bit integers."""
    masks = [sum(1 << b for b in some) for r in range(most + 1) for some in combinations(bits, r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _long(value: int):
    return F.lit(value).cast("long")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct ``fp`` reachable in steps of ``distance`` bits."""
    together = bit_statistics(prints)
    parts = plan_parts(together, prints.count(), distance)
    whole = [sum(flips(bits, 1)) for bits, _ in parts]

    def values(i: int, limit: int):
        """The part's value of ``fp`` and all within ``limit`` bits of it."""
        own = F.col("fp").bitwiseAND(_long(whole[i]))
        return F.transform(F.array(*map(_long, flips(parts[i][0], limit))),
                           lambda flip: F.struct(F.lit(i).alias("part"), own.bitwiseXOR(flip).alias("value")))

    def looked_up(limits: list[int]):
        return F.explode(F.concat(*[values(i, limit) for i, limit in enumerate(limits)]))

    owned = prints.select("fp", looked_up([0] * len(parts)).alias("k")).select("fp", "k.*")
    asked = prints.select("fp", looked_up([t for _, t in parts]).alias("k")).select("fp", "k.*")
    crowded = owned.groupBy("part", "value").count().where(F.col("count") > CROWD).select("part", "value")
    pairs = (asked.join(crowded, ["part", "value"], "left_anti").toDF("part", "value", "a")
             .join(owned.toDF("b", "part", "value"), ["part", "value"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))

    near = len(flips(range(BITS), distance // 2))
    points = flips(range(BITS), (distance + 1) // 2)  # those within distance // 2 come first
    hub = F.min(F.when(F.col("i") < near, F.col("fp"))).over(Window.partitionBy("point"))
    through_points = (asked.join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
                      .select("fp", F.posexplode(F.array(*map(_long, points))).alias("i", "flip"))
                      .select("fp", "i", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
                      .select(F.col("fp").alias("a"), hub.alias("b")).where("a != b"))
    return pairs.union(through_points)


def _rooted(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id, row_hash, fp`` of every row with its group's ``root`` fingerprint and ``component_id``."""
    rows = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected(links(distinct, distance)).toDF("fp", "root")
    rooted = distinct.join(roots, "fp", "left").select("fp", "doc_id", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(rooted.drop("doc_id").join(first, "root"), "fp")


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group all documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is in hexadecimal.  ``component_id`` is the smallest ``doc_id`` that
    can be reached in steps of at most ``distance`` bits.  Null and blank texts share
    fingerprint 0 and link like others; every input row has a row of its own, and
    a null id gives way to any other in its group.
    """
    return _rooted(documents, shingle, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one row of each group, that with the smallest id (null last), with all its columns."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")
    copies = _rooted(documents, shingle, distance).groupBy("root", row.alias("row")).count()
    kept = stored(copies.groupBy("root").agg(F.min(F.struct("row", "count")).alias("one"))
                  .select(F.col("one.row.doc_id").alias("kept_id"), F.col("one.row.row_hash").alias("kept_hash"),
                          F.col("one.count").alias("copies")), "kept-documents")

    def rows_of(some: DataFrame) -> DataFrame:
        return documents.join(some, documents["doc_id"].eqNullSafe(some["kept_id"])
                              & (F.xxhash64(documents["text"]) == some["kept_hash"]), "left_semi")

    repeated = kept.where("copies > 1")  # the kept row itself occurs more than once
    if repeated.isEmpty():
        return rows_of(kept)
    return rows_of(kept.where("copies = 1")).union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
