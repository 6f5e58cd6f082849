"""Exact k nearest neighbours of binary codes by incremental multi-index hashing.

64-bit codes are cut into segments, and each segment's value is an index.  If two codes
differ in at most ``segments * (r + 1) - 1`` bits, then some segment differs in at most
``r``.  So the search looks up the query's segment values, then all values one bit
away, then two, and verifies what it finds.  A query is done once its k-th
neighbour is no farther than the distance that the radius so far covers for sure.

Equal query codes are searched once, for one neighbour more than asked, as a query may find itself.
Codes and lookups meet by segment value, where numpy compares them; only rows that can still be
among a query's neighbours leave a group.  Where many share a segment value, both sides are split
into blocks, and each block of codes meets each block of lookups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import stored
from blotter.session import ship_package

BITS = 64
BLOCK = 1 << 20  # about the most codes, and the most lookups, that meet in one group


def sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, code``: a bit for each positive one of the first 64 dimensions.

    Rows without an id or vector have no code; equal rows count once.
    """
    bits = F.expr(f"aggregate(transform(slice(`{column}`, 1, {BITS}), (x, i) -> if(x > 0, shiftleft(1L, i), 0L)), "
                  "0L, (code, bit) -> code | bit)")
    return vectors.select("vec_id", bits.alias("code")).dropna().distinct()


def _closest(queries: pa.Table, codes: pa.Table, k: int) -> pa.Table:
    """For each query row, its ``k`` nearest codes no farther than its ``limit``; ties by id."""
    codes = codes.sort_by("vec_id")
    ids, values = codes["vec_id"].to_numpy(), codes["code"].to_numpy()
    asked, limit = (queries[c].to_numpy() for c in ("query", "limit"))
    out = []
    rows = max(1, (1 << 21) // max(len(ids), 1))
    for i in range(0, len(asked) if len(ids) else 0, rows):
        part = slice(i, i + rows)
        apart = np.bitwise_count((asked[part, None] ^ values[None]).view(np.uint64)).astype(np.int64)
        rank = apart * len(ids) + np.arange(len(ids))
        if len(ids) > k:
            rank = np.partition(rank, k - 1, axis=1)[:, :k]
        far, at = np.divmod(rank, len(ids))
        q, c = np.nonzero(far <= limit[part, None])
        out.append(pa.table({"query": asked[part][q], "neighbour_id": ids[at[q, c]], "distance": far[q, c]}))
    kind = pa.schema([("query", pa.int64()), ("neighbour_id", pa.int64()), ("distance", pa.int64())])
    return pa.concat_tables(out) if out else kind.empty_table()


def _blocks(rows: DataFrame, name: str, block: int) -> DataFrame:
    """How many blocks the rows of each segment value need: one row per value that a segment can have."""
    return F.broadcast(rows.groupBy("part", "value").agg((F.floor(F.count("*") / block) + 1).alias(name)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int = 8, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest codes of each query: ``query_id, neighbour_id, distance, rank``.

    Both tables have ``vec_id`` and ``code``.  Neighbours are ranked by distance, then by
    id, and a query gets fewer than ``k`` only if there are no more codes.
    """
    spark = codes.sparkSession
    ship_package(spark)
    width = BITS // segments
    # Of equal codes only the k + 1 smallest ids can be among k neighbours.
    copy = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    index = stored(codes.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "codes")

    def segment(code: str, flip=None):
        """``part, value`` of every segment of a code, each changed by every mask in ``flip``."""
        return F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), lambda s: F.transform(
            F.array(*map(F.lit, flip or [0])), lambda f: F.struct(
                s.alias("part"), F.call_function("shiftrightunsigned", F.col(code), s * width)
                .bitwiseAND(F.lit((1 << width) - 1)).bitwiseXOR(f.cast("long")).alias("value"))))))

    def placed(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64(key), own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    parted = index.select("*", segment("code").alias("s")).select("vec_id", "code", "s.*")
    code_blocks = _blocks(parted, "code_block", block)
    keys = ["part", "value", "code_block", "query_block"]
    pending = queries.select(F.col("code").alias("query"), F.lit(BITS).cast("long").alias("limit")).distinct()
    best = None
    for radius in range(width + 1):
        flips = [sum(1 << b for b in some) for some in combinations(range(width), radius)]
        asked = pending.select("*", segment("query", flips).alias("s")).select("query", "limit", "s.*")
        blocks = code_blocks.join(_blocks(asked, "query_block", block), ["part", "value"])
        lookups, held = (rows.join(F.broadcast(blocks), ["part", "value"]) for rows in (asked, parted))
        found = placed(lookups, "query", "query_block", "code_block").groupBy(*keys).cogroup(
            placed(held, "vec_id", "code_block", "query_block").groupBy(*keys)).applyInArrow(
            lambda q, c: _closest(q, c, k + 1), "query long, neighbour_id long, distance long")
        found = (found if best is None else found.union(best.drop("rank"))).distinct()
        rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour_id"))
        best = stored(found.withColumn("rank", rank).where(F.col("rank") <= k + 1), "neighbours")
        covered = segments * (radius + 1) - 1
        reached = best.where(F.col("rank") == k + 1).select("query", F.col("distance").alias("last"))
        pending = stored(pending.join(reached, "query", "left").where(F.col("last").isNull() | (F.col("last") > covered))
                         .select("query", F.coalesce("last", "limit").alias("limit")), "pending-queries")
        if pending.isEmpty():
            break
    # One row per code meets its queries, however many there are.
    near = best.groupBy(F.col("query").alias("code")).agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("vec_id")), 1, k)
    return (queries.join(near, "code").select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "n"))
            .select("query_id", "n.neighbour_id", "n.distance", (F.col("at") + 1).alias("rank")))
