"""Streaming jobs over an input folder: feed responses and mail files as streams.

Each job reads its input table as a file stream (one micro-batch per
``max_files_per_trigger`` files), runs until everything available has been
consumed, and returns the stored result.  A job given an existing
``state_dir`` resumes from its checkpoint; by default every call starts a
fresh state folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import cleaning, email, feed, timeseries
from blotter.plans.incidents import snapshot
from blotter.session import fresh_folder, workspace
from blotter.sources.maildir import ARRIVALS_SCHEMA, note_arrivals, read_files
from blotter.sources.tables import is_complete, table_path
from blotter.streaming.feed_upsert import FeedUpsertStream
from blotter.streaming.mail_landing import MailLandingStream


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files at ``path`` (a folder, or one file).

    A single file is watched as its folder filtered to that file's name, since
    a file stream needs a folder to list.
    """
    import pyarrow.fs as pafs

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, local = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    if fs.get_file_info(local).type == pafs.FileType.File:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_feed_stream(spark: SparkSession, tables_dir: str, pages_path: str, state_dir: str,
                      max_files_per_trigger: int | None = None, on_batch=None) -> FeedUpsertStream:
    """Initialise (first run only) and run the feed upsert stream until the input is consumed."""
    stream = FeedUpsertStream(spark, state_dir, on_batch=on_batch)
    curated = cleaning.curated_incidents(snapshot(spark, tables_dir), extra=("updated_on",))
    stream.initialize(feed.snapshot_versions(curated))
    stream.start(stream_source(spark, pages_path, max_files_per_trigger)).awaitTermination()
    return stream


def feed_stream_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       pages_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed responses applied to the curated incident table as they arrive."""
    state_dir = state_dir or fresh_folder(workspace(spark, tables_dir), "feed_stream")
    stream = start_feed_stream(spark, tables_dir, pages_path or table_path(tables_dir, "feed_pages"),
                               state_dir, max_files_per_trigger)
    return stream.table()


def refresh_report(stream: FeedUpsertStream, batch_id: int) -> None:
    """Replace the stored theft report with one from the stream's daily counts; no incident is read."""
    report = timeseries.rolling_report_from_days(stream.daily_counts(batch_id))
    report.write.mode("overwrite").parquet(f"{stream.state_dir}/report")


def theft_report_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        pages_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The theft rolling report kept current while feed responses stream in."""
    state_dir = state_dir or fresh_folder(workspace(spark, tables_dir), "theft_report_stream")
    stream = start_feed_stream(spark, tables_dir, pages_path or table_path(tables_dir, "feed_pages"),
                               state_dir, max_files_per_trigger, on_batch=refresh_report)
    if not is_complete(spark, f"{state_dir}/report"):
        refresh_report(stream, -1)
    return timeseries.sort_report(spark.read.parquet(f"{state_dir}/report"), [])


def _mail_stream(spark: SparkSession, tables_dir: str, chunks: bool, state_dir: str | None,
                 files_path: str | None, max_files_per_trigger: int | None) -> MailLandingStream:
    state_dir = state_dir or fresh_folder(workspace(spark, tables_dir), "mail_stream")
    stream = MailLandingStream(spark, state_dir, chunks=chunks)
    source = stream_source(spark, files_path or table_path(tables_dir, "mail_files"), max_files_per_trigger)
    stream.start(source).awaitTermination()
    return stream


def mail_stream_clean(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      files_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned email table kept current as mail files land (rejects quarantined)."""
    return _mail_stream(spark, tables_dir, False, state_dir, files_path, max_files_per_trigger).clean_emails()


def mail_stream_chunks(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       files_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Token-window table kept current as mail files land."""
    return _mail_stream(spark, tables_dir, True, state_dir, files_path, max_files_per_trigger).chunk_rows()


def land_maildir(spark: SparkSession, root: str, state_dir: str, chunks: bool = True) -> MailLandingStream:
    """Clean and chunk the files that have come to a mail directory since the last call with this ``state_dir``.

    New files are listed first, hidden ones too, and the list is the stream's source, so a stopped
    run neither loses nor repeats a file.  Paths are those below ``root``.
    """
    arrivals = f"{state_dir.rstrip('/')}/arrivals"
    note_arrivals(spark, root, arrivals)
    stream = MailLandingStream(spark, state_dir, chunks=chunks, parse=email.parse_read_files)
    listed = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(arrivals)
    stream.start(read_files(spark, root, listed, prefix="")).awaitTermination()
    return stream
