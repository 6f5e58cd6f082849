"""Token ids of a corpus as binary record files with an offset index.

A file is a row of frames and a final line feed.  A frame is

    length of the data     8 bytes
    masked CRC of those    4 bytes
    data                   ``length`` bytes
    masked CRC of the data 4 bytes

and its data is a header (``doc_id``, whether it has one, bytes per id: 10 bytes)
followed by the ids.  All numbers are little-endian; CRCs are CRC-32, rotated and
offset so that data which holds checksums itself is still checked well.

Spark writes and commits the files, so they can lie in any store it knows, and a
lost executor leaves no half-written one.  The index is read off the finished
files, which checks every frame, and tells where each document's frame begins:
a trainer can read documents in any order with one seek each.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tokens import Encoder
from blotter.llm.words import portions
from blotter.session import ship_package

LENGTH, CRC, HEADER = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q?B")
FILE_BYTES = 32 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    data = HEADER.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes()
    length = LENGTH.pack(len(data))
    return b"".join([length, CRC.pack(masked_crc(length)), data, CRC.pack(masked_crc(data))])


def read_frame(file: BinaryIO) -> tuple[int | None, np.ndarray] | None:
    """The document at the file's position, or None at its end; ValueError if it is damaged."""
    length = file.read(LENGTH.size)
    if length == b"\n":
        return None
    crc = file.read(CRC.size)
    if len(crc) < CRC.size or CRC.unpack(crc)[0] != masked_crc(length):
        raise ValueError("damaged record length")
    data, crc = file.read(LENGTH.unpack(length)[0]), file.read(CRC.size)
    if len(crc) < CRC.size or CRC.unpack(crc)[0] != masked_crc(data):
        raise ValueError("damaged record data")
    doc_id, has_id, width = HEADER.unpack_from(data)
    return doc_id if has_id else None, np.frombuffer(data, f"<u{width}", offset=HEADER.size)


def read_frames(file: BinaryIO) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Byte position, ``doc_id`` and ids of every document of a file."""
    while True:
        at = file.tell()
        found = read_frame(file)
        if found is None:
            return
        yield at, *found


def write_records(documents: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Encode every text, append ``end``, and write all documents in ascending order of ``doc_id``.

    Null ids come first and null texts count as empty.  Files hold about 32 MB, more only
    where one document does.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def frames(batches):
        encoder = Encoder.of(shared.value)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
        block, size = [], 0
        for batch in portions(batches, 4 << 20):
            ids, offsets = encoder.encode(batch.column("text"), end)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                block.append(frame(doc_id, ids[offsets[i]:offsets[i + 1]], width))
                size += len(block[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(block)], pa.binary())], ["block"])
                    block, size = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(block)], pa.binary())], ["block"])

    # The text writer puts out a string's bytes as they are, and a line feed after each row.
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(frames, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def index_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all files back: ``doc_id, file, position, start, n_tokens, ids_crc32``, one row per document.

    ``position`` is the frame's byte offset in its file and ``start`` the number of ids in
    all documents before it.
    """
    ship_package(spark)

    def read(batches):
        import io

        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, before = [], 0
                for at, doc_id, ids in read_frames(io.BytesIO(content.as_buffer())):
                    rows.append((doc_id, name.as_py(), at, before, len(ids), zlib.crc32(ids.astype("<u4"))))
                    before += len(ids)
                columns = [pa.array(c, pa.string() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "position", "before", "n_tokens", "ids_crc32"])

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(read, "doc_id long, file string, position long, before long, n_tokens long, ids_crc32 long"))


def write_index(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Write the offset index of the record files in ``path`` as Parquet and return it."""
    partial = f"{index_path}/by-file"
    index_records(spark, path).write.parquet(partial)
    rows = spark.read.parquet(partial)
    files = rows.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("n"))
    base = F.sum("n").over(Window.orderBy("first")) - F.col("n")  # one row per file
    (rows.join(files.select("file", base.alias("base")), "file")
     .select("doc_id", "file", "position", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
     .write.parquet(f"{index_path}/index"))
    return spark.read.parquet(f"{index_path}/index")
