"""Apply feed responses to the incident table as they arrive.

One stream's state folder holds, besides the :class:`~blotter.sources.versions.VersionTable`
of all incident versions (``table``, ``layout``):

* ``stops/batch_id=<n>``: the first empty page offset of each crawl seen in a
  batch.  Records at or beyond their crawl's stop don't count, as in replay.  A page
  may arrive before the stop that rules it out: its versions are stored like any others,
  and the batch that brings the stop marks them, and what they had replaced, anew;
* ``staged/batch_id=<n>``: the touched parts of the table as a batch leaves them;
* ``daily_counts/batch_id=<n>``: current incidents per category, day and district after a
  batch, from the counts before it and the touched parts only.  It is written last before
  the table changes, so a batch replayed after a failure either starts anew from
  an unchanged table or only publishes what it had staged;
* ``checkpoint``: the stream's offset and commit logs (which responses were
  consumed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators import feed
from blotter.operators.cleaning import CURATED_COLUMNS, CURATED_MAX_LENGTHS
from blotter.sources.catalog import validate_rows
from blotter.sources.tables import is_complete
from blotter.sources.versions import VersionTable

DAY = ["primary_type", "crime_date", "district"]


class FeedUpsertStream:
    """A restartable stream that merges feed responses into the incident table."""

    def __init__(self, spark: SparkSession, state_dir: str, bucket_width: int = 100_000, on_batch=None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.on_batch = on_batch
        self.versions = VersionTable(spark, self.state_dir, lambda v: feed.mark_latest(v, self._stops()), bucket_width)

    def initialize(self, versions: DataFrame) -> None:
        """Store the starting table (once; a restart keeps the table it finds)."""
        if is_complete(self.spark, self._of_batch("daily_counts", -1)):
            return
        self.spark.createDataFrame([], "crawl_id bigint, stop_offset bigint") \
            .write.mode("overwrite").parquet(self._of_batch("stops", -1))
        self.versions.create(versions)
        self._per_day(self.versions.rows(), 1).write.mode("overwrite").parquet(self._of_batch("daily_counts", -1))

    def _of_batch(self, name: str, batch_id: int) -> str:
        return f"{self.state_dir}/{name}/batch_id={batch_id}"

    def table(self) -> DataFrame:
        """The current table with the curated columns plus ``updated_on``."""
        return self.versions.rows().where("latest").select(*CURATED_COLUMNS, "updated_on")

    def daily_counts(self, batch_id: int) -> DataFrame:
        """Current incidents per category, day and district after a batch (-1: before the first)."""
        return self.spark.read.parquet(self._of_batch("daily_counts", batch_id))

    def _stops(self) -> DataFrame:
        """The first empty page offset of each crawl, over all batches so far."""
        stops = self.spark.read.parquet(f"{self.state_dir}/stops")
        return stops.groupBy("crawl_id").agg(F.min("stop_offset").alias("stop_offset"))

    @staticmethod
    def _per_day(rows: DataFrame, sign: int) -> DataFrame:
        return rows.where("latest").groupBy("primary_type", F.to_date("occurrence_date").alias("crime_date"), "district").agg(
            (F.count("*") * sign).alias("daily_count"))

    def process_batch(self, pages: DataFrame, batch_id: int) -> None:
        staged_path = self._of_batch("staged", batch_id)
        counts_path = self._of_batch("daily_counts", batch_id)
        if not is_complete(self.spark, counts_path):
            feed.crawl_stops(pages).select(F.col("crawl_id").cast("bigint"), F.col("stop_offset").cast("bigint")) \
                .write.mode("overwrite").parquet(self._of_batch("stops", batch_id))
            stops = self.spark.read.parquet(self._of_batch("stops", batch_id))
            overrun = None if stops.isEmpty() else (
                self.versions.rows().join(stops, "crawl_id").where("seq >= stop_offset").select("bucket"))
            versions = feed.feed_versions(feed.records_to_table(feed.distinct_pages(pages, self._stops())))
            before = self.versions.stage(versions, staged_path, overrun)
            staged = self.spark.read.parquet(staged_path)
            validate_rows(staged.where("latest"), "id", CURATED_MAX_LENGTHS)
            changes = self._per_day(before, -1).unionByName(self._per_day(staged, 1))
            (self.daily_counts(batch_id - 1).unionByName(changes).groupBy(*DAY)
             .agg(F.sum("daily_count").alias("daily_count")).where("daily_count != 0")
             .write.mode("overwrite").parquet(counts_path))
        self.versions.publish(staged_path)
        if self.on_batch is not None:
            self.on_batch(self, batch_id)

    def start(self, source: DataFrame, trigger_available_now: bool = True) -> StreamingQuery:
        """Run the stream over a streaming DataFrame of feed responses."""
        writer = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if trigger_available_now else writer
        return writer.start()
