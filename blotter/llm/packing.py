"""Pack documents into as few fixed-length token sequences as possible.

Best-fit decreasing puts each piece, longest first, into the fullest sequence that
still has room.  Only lengths matter for that, and there are no more of them than a
sequence has tokens.  So Spark counts the pieces of each length, the driver packs
the counts (a segment tree finds the tightest open sequence), and every piece
finds its sequence by its rank among the pieces of its length.  The plan's size
depends on the sequence length alone, and the packing is that of one pass over all
documents.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.staging import stored
from blotter.llm.tokens import Encoder
from blotter.llm.words import portions
from blotter.session import ship_package


class OpenRooms:
    """A segment tree over the room left in open sequences: the least room of at least ``n``."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = np.zeros(2 * self.leaves, bool)

    def set(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, n: int) -> int | None:
        node = self.leaves + n
        while not self.any[node]:
            while node % 2:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        return node - self.leaves


def pack_lengths(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over piece counts by length.

    Returns rows ``length, rank, sequence, offset``, sorted: from that rank on, up to
    the next row, the pieces of that length go to consecutive sequences at that offset.
    """
    rooms = OpenRooms(capacity)
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: [(first sequence, how many)]
    made, runs = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = rooms.tightest(length)
            if room is None:
                room = capacity
                first, n = made, -(-left // (capacity // length))
                made += n
            else:
                first, n = groups[room].pop()
            each = min(room // length, left)
            filled = min(n, left // each)  # these take ``each`` pieces; a later round fills the rest
            for layer in range(each):
                runs.append((length, rank, first, capacity - room + layer * length))
                rank += filled
            left -= filled * each
            for at, many, rest in ((first, filled, room - each * length), (first + filled, n - filled, room)):
                if many and rest:
                    groups[rest].append((at, many))
                    rooms.set(rest, True)
            rooms.set(room, bool(groups[room]))
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def cut_pieces(documents: DataFrame, tokenizer: str, end: int, capacity: int, with_ids: bool) -> DataFrame:
    """Encode each text, append ``end``, and cut what is longer than ``capacity``.

    Gives the columns of ``PIECE`` with ``task`` and ``rank``, which counts the earlier
    pieces of the same length in the same task.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        encoder, seen = Encoder.of(shared.value), np.zeros(capacity + 1, np.int64)
        for batch in portions(batches, 4 << 20):
            ids, offsets = encoder.encode(batch.column("text"), end)
            n = np.diff(offsets)
            parts = -(-n // capacity)
            piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(np.repeat(n, parts) - start, capacity)
            order = np.argsort(length, kind="stable")
            kinds, first, times = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) + np.repeat(seen[kinds] - first, times)
            seen[kinds] += times
            stops = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            data = ids.astype("<u4").tobytes()  # checksums are over little-endian 32-bit ids
            crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(stops.tolist(), stops[1:].tolist())]
            kept = pa.ListArray.from_arrays(stops, ids.astype(np.int32)) if with_ids else pa.nulls(
                len(piece), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), parts))),
                 pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crcs, pa.int64()), kept,
                 pa.array(np.full(len(piece), TaskContext.get().partitionId(), np.int32)), pa.array(rank)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "rank"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"{PIECE}, task int, rank long")


def pack_documents(documents: DataFrame, tokenizer: str, end: int, capacity: int = 4096,
                   with_ids: bool = True) -> DataFrame:
    """Place every piece of every document: the columns of ``PIECE``, ``sequence_id`` and ``offset``.

    ``start`` is the piece's place in its document and ``offset`` that in its sequence,
    which has no gaps.  A null text counts as empty and still has its end token;
    repeated rows are packed as documents of their own.  ``with_ids=False`` leaves ``ids``
    null, for a plan without the data.
    """
    pieces = stored(cut_pieces(documents, tokenizer, end, capacity, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task")
    bases = by_task.select("length", "task", (F.sum("count").over(earlier) - F.col("count")).alias("base"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    shared = documents.sparkSession.sparkContext.broadcast(pack_lengths(counts, capacity))
    span = max(counts.values(), default=0) + 1

    def place(batches):
        plan = shared.value
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = plan[np.searchsorted(keys, length * span + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return (pieces.join(bases, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                    (F.col("rank") + F.col("base")).alias("rank"))
            .mapInArrow(place, f"{PIECE}, sequence_id long, offset long"))
