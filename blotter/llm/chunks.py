"""Remove passages that stood earlier in the corpus, wherever they begin.

Each text is cut where its content says so: a gear hash rolls over the bytes, and
a cut lies at every place whose hash is the largest within ``reach`` bytes on both
sides.  Text inserted before a passage shifts its chunks but doesn't change them,
and a chunk is at least ``reach`` bytes long.  Chunks are compared by digest; the
first place of each stays.  What goes are repeated chunks, alone or in a row, that
have ``least`` bytes or more together, so chance repeats of a phrase stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import stored
from blotter.llm.words import portions, text_bytes
from blotter.session import ship_package

GEAR = np.random.default_rng(10).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, a hash of it and the 15 bytes before it."""
    rolled = GEAR[data]
    for span in (1, 2, 4, 8):
        rolled[span:] += rolled[:-span] << np.uint32(span)  # each step doubles the bytes that count
    return rolled


def largest_within(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place, the largest of the ``reach`` values that begin there."""
    best, span = values.copy(), 1
    while span < reach:
        step = min(span, reach - span)
        best[:-step] = np.maximum(best[:-step], best[step:])
        span += step
    return best


def cut_points(data: np.ndarray, reach: int) -> np.ndarray:
    """Where the chunks of one text begin, 0 included; never inside a UTF-8 character."""
    n = len(data)
    if n <= 2 * reach:
        return np.zeros(1, np.int64)
    rolled = gear_hashes(data)
    best = largest_within(rolled, reach)
    i = np.flatnonzero(rolled[reach:n - reach] > best[:n - 2 * reach]) + reach
    i = i[rolled[i] >= best[i + 1]]
    while len(inside := np.flatnonzero((data[i] & 0xC0) == 0x80)):
        i[inside] -= 1
    return np.concatenate([[0], i])


def find_chunks(documents: DataFrame, reach: int) -> DataFrame:
    """``doc_id, row_hash, starts, digests``: where each text's chunks begin, in bytes, and their digests."""
    ship_package(documents.sparkSession)

    def cut(batches):
        import xxhash

        for batch in portions(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts, digests, ends = [], [], [0]
            for a, b in zip(offsets, offsets[1:]):
                points = cut_points(data[a:b], reach)
                text = data[a:b].tobytes()
                edges = [*points.tolist(), len(text)]
                starts.append(points)
                digests += [xxhash.xxh64_intdigest(text[s:e]) for s, e in zip(edges, edges[1:])]
                ends.append(ends[-1] + len(points))
            ends = np.array(ends, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(ends, np.concatenate(starts).astype(np.int32)),
                 pa.ListArray.from_arrays(ends, np.array(digests, np.uint64).view(np.int64))],
                ["doc_id", "row_hash", "n_bytes", "starts", "digests"])

    return documents.select("doc_id", F.xxhash64("text").alias("row_hash"), "text").mapInArrow(
        cut, "doc_id long, row_hash long, n_bytes long, starts array<int>, digests array<long>")


def repeated_spans(documents: DataFrame, reach: int = 24, least: int = 80) -> DataFrame:
    """The byte ranges to remove: ``doc_id, row_hash, spans array<struct<start, stop>>``, ascending."""
    chunks = (stored(find_chunks(documents, reach), "chunks")
              .select("doc_id", "row_hash", F.arrays_zip(
                  "starts", F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.col("n_bytes").cast("int"))),
                  "digests").alias("chunks"))
              .select("doc_id", "row_hash", F.posexplode("chunks").alias("i", "c"))
              .select("doc_id", "row_hash", "i", F.col("c.starts").alias("start"), F.col("c.1").alias("stop"),
                      F.col("c.digests").alias("digest")))
    place = F.struct("doc_id", "row_hash", "i")
    first = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    again = chunks.join(first.select("digest", "first"), "digest").where(place != F.col("first"))

    # Neighbouring repeated chunks make one span: their number less their rank is the same.
    rank = F.row_number().over(Window.partitionBy("doc_id", "row_hash").orderBy("i"))
    return (again.dropDuplicates(["doc_id", "row_hash", "i"]).withColumn("span", F.col("i") - rank)
            .groupBy("doc_id", "row_hash", "span")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .where(F.col("stop") - F.col("start") >= least)
            .groupBy("doc_id", "row_hash").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans")))


def drop_repeated_passages(documents: DataFrame, reach: int = 24, least: int = 80) -> DataFrame:
    """Delete the repeated chunks from every text; all columns are kept.

    A passage stays where its ``doc_id`` is smallest (null first), and up to a chunk of
    it stays at each end of a later copy.  A text that is wholly repeated becomes
    empty and a null text stays null.  Rows that share ``doc_id`` and text are one
    place: each of them is treated alike.
    """
    found = repeated_spans(documents, reach, least).toDF("gone_id", "gone_hash", "gone")
    spans = "gone".ljust(max(map(len, documents.columns)) + 1, "_")  # longer than any name in the table
    joined = (documents.alias("d")
              .join(found.alias("g"), F.col("d.doc_id").eqNullSafe(F.col("g.gone_id"))
                    & (F.xxhash64("d.text") == F.col("g.gone_hash")), "left")
              .select(F.col("g.gone").alias(spans), *[F.col(f"d.`{c}`") for c in documents.columns]))
    at = documents.columns.index("text")

    def rewrite(batches):
        for batch in batches:
            texts = batch.column(at + 1).to_pylist()
            for i, gone in enumerate(batch.column(0).to_pylist()):
                if gone:
                    data, kept, end = texts[i].encode(), [], 0
                    for span in gone:
                        kept.append(data[end:span["start"]])
                        end = span["stop"]
                    texts[i] = b"".join([*kept, data[end:]]).decode()
            columns = batch.columns[1:]
            columns[at] = pa.array(texts, batch.schema.field(at + 1).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[1:])

    return joined.mapInArrow(rewrite, documents.schema)
