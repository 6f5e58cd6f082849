"""Mail trees: list every file, read bytes, decode to text.

Spark's ``binaryFile`` source silently skips empty files, names starting
with ``_`` or ``.``, and folders starting with ``_`` (mail folders are often
named ``_sent_mail``).  :func:`read_maildir` therefore lists the tree itself:
executors list the folders of each depth in parallel with ``pyarrow.fs``
and then read the files spread by path hash, so listing and reading are
distributed, a crowded mailbox is no hot task, and nothing is skipped.  The result has the layout
of a ``mail_files`` table (``path, modification_time, length, content``); it
is worth compacting a large tree into that Parquet layout once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import checkpoint_root, fresh_folder, ship_package

MAIL_FILES_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


# Stands before a letter in place of the characters that decoding must tell apart.
ESCAPE, REPLACEMENT = "\ue000", "\ufffd"


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decoded_text(content) -> Column:
    """UTF-8 text with invalid byte sequences dropped and CRLF / CR turned into LF.

    Spark puts a replacement character for invalid bytes.  Those the text has itself are
    escaped meanwhile, so that only the others are dropped.
    """
    text = (F.col(content) if isinstance(content, str) else content).cast("string")
    escaped = _replaced(text, (ESCAPE, f"{ESCAPE}a"), (REPLACEMENT, f"{ESCAPE}b"))
    dropped = _replaced(F.make_valid_utf8(escaped), (REPLACEMENT, ""), (f"{ESCAPE}b", REPLACEMENT), (f"{ESCAPE}a", ESCAPE))
    return _replaced(F.when(F.is_valid_utf8(text), text).otherwise(dropped), ("\r\n", "\n"), ("\r", "\n"))


def maildir_text(mail_files: DataFrame) -> DataFrame:
    """``path, text, n_chars`` for every file, empty and hidden ones included."""
    text = decoded_text("content")
    return mail_files.select("path", text.alias("text")).withColumn("n_chars", F.length("text"))


LISTING_SCHEMA = "path string, is_dir boolean, modification_time timestamp_ntz, length bigint"
ARRIVALS_SCHEMA = "path string, modification_time timestamp_ntz, length bigint"
LIST_BATCH = 10_000
READ_BATCH_BYTES = 64 << 20


def _filesystem(root: str):
    import pyarrow.fs as pafs

    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def _listing_rows(root: str, folders: Iterator[str]) -> Iterator[pd.DataFrame]:
    """Entries directly inside each folder, in batches of at most ``LIST_BATCH``."""
    import pyarrow.fs as pafs

    fs, base = _filesystem(root)
    base = base.rstrip("/")
    rows = []
    for folder in folders:
        for info in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}" if folder else base)):
            rel = info.path[len(base) + 1:]
            is_dir = info.type == pafs.FileType.Directory
            if not is_dir and info.type != pafs.FileType.File:
                continue
            mtime = info.mtime.replace(tzinfo=None) if info.mtime else None
            rows.append((rel, is_dir, mtime, None if is_dir else info.size))
            if len(rows) >= LIST_BATCH:
                yield pd.DataFrame(rows, columns=["path", "is_dir", "modification_time", "length"])
                rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["path", "is_dir", "modification_time", "length"])


def list_files(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """Every file under ``root`` (relative ``path``, ``modification_time``, ``length``).

    The tree is listed one depth at a time: executors list the folders of the
    current depth in parallel, and each depth's entries are written under
    ``work_dir`` (cutting the lineage) before their folders are listed in turn.
    No folder's contents pass through the driver, which only tests whether
    another depth exists.
    """
    ship_package(spark)
    level = _listing_frame(spark, root, spark.createDataFrame([("",)], "folder string"))
    depth = 0
    paths = []
    while True:
        path = f"{work_dir}/depth={depth}"
        level.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        paths.append(path)
        folders = stored.where("is_dir").select(F.col("path").alias("folder"))
        if folders.isEmpty():
            break
        level = _listing_frame(spark, root, folders)
        depth += 1
    return spark.read.parquet(*paths).where(~F.col("is_dir")).drop("is_dir")


def _listing_frame(spark: SparkSession, root: str, folders: DataFrame) -> DataFrame:
    spread = folders.repartition(max(1, spark.sparkContext.defaultParallelism), "folder")

    def list_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _listing_rows(root, iter(batch["folder"]))

    return spread.mapInPandas(list_part, LISTING_SCHEMA)


def read_maildir(spark: SparkSession, root: str, work_dir: str, prefix: str = "maildir",
                 partitions: int | None = None) -> DataFrame:
    """Every file under ``root`` as ``path, modification_time, length, content``.

    Files are listed with :func:`list_files` (listings kept under ``work_dir``) and read with :func:`read_files`.
    """
    return read_files(spark, root, list_files(spark, root, work_dir), prefix, partitions)


def read_files(spark: SparkSession, root: str, files: DataFrame, prefix: str = "maildir",
               partitions: int | None = None) -> DataFrame:
    """The contents of listed files; ``files`` may be a stream.

    ``path`` becomes ``<prefix>/<path relative to root>`` (no slash before it if ``prefix`` is empty).  Files are
    spread over ``partitions`` tasks by path hash, so a mailbox holding most of the files
    is read by many tasks; each task reads in batches of about 64 MiB.  A file that
    can't be read has null ``length`` and ``content``.
    """
    ship_package(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    spread = files.repartition(n, F.xxhash64("path"))

    def read_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = _filesystem(root)
        base = base.rstrip("/")
        rows, size = [], 0
        for batch in batches:
            for rel, mtime in zip(batch["path"], batch["modification_time"]):
                try:
                    with fs.open_input_stream(f"{base}/{rel}", compression=None) as stream:
                        data = stream.read()
                except OSError:
                    data = None
                mt = None if pd.isna(mtime) else mtime
                rows.append((f"{prefix}/{rel}" if prefix else rel, mt, None if data is None else len(data), data))
                size += len(data or b"")
                if size >= READ_BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=["path", "modification_time", "length", "content"])
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["path", "modification_time", "length", "content"])

    return spread.select("path", "modification_time").mapInPandas(read_part, MAIL_FILES_SCHEMA)


def note_arrivals(spark: SparkSession, root: str, arrivals: str) -> None:
    """Append the files under ``root`` that ``arrivals`` doesn't have yet to that Parquet folder.

    Files are told apart by path, so each is noted once, also after a run that stopped while it
    appended.  Mail programs write a file elsewhere and move it into place; one that
    is still growing when it is listed is read as far as it goes.
    """
    spark.createDataFrame([], ARRIVALS_SCHEMA).write.mode("append").parquet(arrivals)
    known = spark.read.schema(ARRIVALS_SCHEMA).parquet(arrivals)
    listed = list_files(spark, root, fresh_folder(f"{checkpoint_root(spark)}/blotter", "listing"))
    listed.join(known, "path", "left_anti").select("path", "modification_time", "length").write.mode("append").parquet(arrivals)
