"""Clean and chunk mail files as they land, exactly once across restarts.

Each micro-batch of newly arrived files is parsed once into
``parsed/batch_id=<n>``; the accepted emails, the quarantine and the token
windows are then written to ``<output>/batch_id=<n>``.  The stream's
checkpoint records which input files each batch holds, and every write of a
batch replaces only that batch's folder, so a batch replayed after a stop
rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.operators import email
from blotter.session import checkpoint_root
from blotter.sources.tables import is_complete


class MailLandingStream:
    """Parse, clean and (optionally) chunk mail files batch by batch."""

    def __init__(self, spark: SparkSession, state_dir: str, chunks: bool = False,
                 window: int = 400, overlap: int = 50, min_chars: int = 10,
                 parse: Callable[[DataFrame], DataFrame] = email.parse_emails):
        checkpoint_root(spark)
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.chunks = chunks
        self.window = window
        self.overlap = overlap
        self.min_chars = min_chars
        self.parse = parse

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        parsed_path = self.path(f"parsed/batch_id={batch_id}")
        self.parse(files.select("path", "content")).write.mode("overwrite").parquet(parsed_path)
        parsed = self.spark.read.parquet(parsed_path)
        good_rows = email.clean_email_table(parsed, self.min_chars)
        _, rejected = email.split_errors(parsed)
        rejected.write.mode("overwrite").parquet(self.path(f"quarantine/batch_id={batch_id}"))
        good_rows.write.mode("overwrite").parquet(self.path(f"clean_emails/batch_id={batch_id}"))
        if self.chunks:
            cleaned = self.spark.read.parquet(self.path(f"clean_emails/batch_id={batch_id}"))
            email.email_windows(cleaned, self.window, self.overlap).write.mode("overwrite").parquet(
                self.path(f"windows/batch_id={batch_id}"))

    def start(self, source: DataFrame, trigger_available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if trigger_available_now else writer
        return writer.start()

    def _read(self, name: str, columns: list[str]) -> DataFrame:
        """All batches of a table; no rows before the first one."""
        if not is_complete(self.spark, self.path(f"{name}/batch_id=0")):
            kinds = ", ".join(f"`{c}` {'array<string>' if c == 'windows' else 'string'}" for c in columns)
            return self.spark.createDataFrame([], kinds)
        return self.spark.read.parquet(self.path(name)).select(*columns)

    def clean_emails(self) -> DataFrame:
        return self._read("clean_emails", ["path", "Date", "From", "To", "Cleaned_Body"])

    def chunk_rows(self) -> DataFrame:
        """One row per token window; stored is each email once, with all its windows."""
        return email.explode_chunks(self._read("windows", ["path", "Date", "From", "To", "Cleaned_Body", "windows"]), "windows")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", ["path", "reason"])
