"""Feed jobs over an input folder holding ``feed_pages.parquet`` (and the snapshot)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.incident import is_numeric_text, parse_timestamp, strip_ws
from blotter.operators import cleaning, feed, profile, timeseries
from blotter.operators.cleaning import CURATED_MAX_LENGTHS
from blotter.plans.incidents import _db, snapshot
from blotter.session import fresh_folder, workspace
from blotter.sources.catalog import reload_table, replace_table
from blotter.sources.csv import read_csv, write_csv
from blotter.sources.paged_feed import Fetch, crawl_feed
from blotter.sources.tables import read_table, union_batches
from blotter.sources.versions import VersionTable

log = logging.getLogger(__name__)

FEED_PAGES = "feed_pages"
RECRAWLS = "feed_recrawls"


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_PAGES)


def feed_snapshot_csv(spark: SparkSession, tables_dir: str, max_rows: int | None = 100_000,
                      output: str | None = None) -> DataFrame:
    """Replay every recorded crawl into flat records and write one CSV folder per crawl.

    Records are stored once as Parquet (split by crawl); the CSV folders and
    the returned rows read that copy.  ``output`` names a new folder for both.  A crawl without records writes nothing.
    """
    base = output or fresh_folder(workspace(spark, tables_dir), "feed")
    return export_records(feed.feed_records(feed_pages(spark, tables_dir), max_rows), base)


def export_records(records: DataFrame, base: str) -> DataFrame:
    """Store replayed records under ``base`` as Parquet and as CSV with a header, a folder for each crawl."""
    records.write.partitionBy("crawl_id").parquet(f"{base}/records")
    stored = records.sparkSession.read.schema(records.schema).parquet(f"{base}/records").select(
        "crawl_id", "seq", *feed.RECORD_COLUMNS)
    write_csv(stored, f"{base}/snapshot_csv", partition_by=["crawl_id"])
    return stored


def live_crawls(spark: SparkSession, feeds: dict[int, Fetch], output: str, page_sizes: dict[int, int] | None = None,
                **settings) -> DataFrame:
    """Fetch each live feed to its end and give all responses, in the layout that every feed job replays.

    ``feeds`` has a way to ask for each ``crawl_id``, such as ``http_fetch(url)``.  A stopped run goes on
    under the same ``output``.  ``settings`` are those of :func:`blotter.sources.paged_feed.crawl_feed`.
    """
    crawls = [crawl_feed(spark, fetch, f"{output}/crawl-{crawl_id}", crawl_id, (page_sizes or {}).get(crawl_id, 5_000), **settings)
              for crawl_id, fetch in feeds.items()]
    return union_batches(crawls)


def live_feed_report(spark: SparkSession, responses: DataFrame, output: str) -> DataFrame:
    """From fetched responses to the theft report of each feed: CSV snapshot, quarantine, curated table, report.

    Gives ``crawl_id`` and the columns of the theft report.  The curated table is read from the
    CSV files; the first usable record of an id counts, and feeds never affect one another.
    """
    base = fresh_folder(output, "report")
    records = export_records(feed.feed_records(responses), base)
    feed.record_rejects(records).write.parquet(f"{base}/rejects")
    rows = exported_records(spark, f"{base}/snapshot_csv")
    usable = rows.withColumn("reason", feed.record_reason()).select(
        *rows.columns, F.explode(F.filter(F.array("reason"), lambda r: r.isNull())).alias("reason")).drop("reason")
    # An id of each feed is a key of its own while the rows are cleaned.
    keyed = usable.withColumn("id", F.struct(F.col("crawl_id").cast("bigint").alias("crawl_id"), F.col("id").cast("bigint").alias("id")))
    curated = cleaning.curated_incidents(keyed.withColumnRenamed("seq", "feed_offset"))
    curated.select("id.crawl_id", "id.id", *[c for c in curated.columns if c != "id"]).write.parquet(f"{base}/curated")
    thefts = timeseries.filter_category(spark.read.parquet(f"{base}/curated"), "primary_type", "THEFT")
    return timeseries.rolling_report_by_group(thefts, "crawl_id")


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed records of all crawls, without a row cap."""
    return feed.feed_records(feed_pages(spark, tables_dir))


def feed_crawl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttles, failures, refetches and page tiling per recorded crawl."""
    return feed.crawl_audit(feed_pages(spark, tables_dir))


def feed_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which record keys the feed sends, and how often."""
    return feed.key_profile(feed_pages(spark, tables_dir))


def feed_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records the upsert ignores, with the reason."""
    return feed.record_rejects(all_records(spark, tables_dir))


def merged_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated snapshot rows merged with every crawl's valid records (latest per id)."""
    curated = cleaning.curated_incidents(snapshot(spark, tables_dir), extra=("updated_on",))
    versions = feed.snapshot_versions(curated).unionByName(feed.feed_versions(all_records(spark, tables_dir)))
    return feed.latest_versions(versions)


def incident_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and store the merged incident table; reruns give the same table."""
    db = _db(spark, tables_dir)
    return reload_table(
        merged_incidents(spark, tables_dir),
        f"{db}.current_incidents",
        f"{workspace(spark, tables_dir)}/current_incidents",
        key="id",
        max_lengths=CURATED_MAX_LENGTHS,
    )


def open_history(spark: SparkSession, folder: str) -> VersionTable:
    """The stored history of incidents under ``folder``; ``create`` starts it, :func:`add_crawls` extends it."""
    return VersionTable(spark, folder, feed.mark_changes)


def add_crawls(history: VersionTable, pages: DataFrame, rank: int = 1) -> None:
    """Put whole crawls into the history: only the id ranges that they hold are read and written.

    Crawls can come in any order, and again.  At the same time of update a version of higher ``rank`` counts.
    """
    history.merge(feed.feed_versions(feed.feed_records(pages)).withColumn("from_feed", F.lit(rank)))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every incident's states, then add the feed's crawls and the later ones.

    The curated table as it stood at time T is the rows with ``valid_from <= T`` and ``valid_to`` null or after T.
    """
    history = open_history(spark, fresh_folder(workspace(spark, tables_dir), "incident_history"))
    curated = cleaning.curated_incidents(snapshot(spark, tables_dir), extra=("updated_on",))
    history.create(feed.snapshot_versions(curated))
    add_crawls(history, feed_pages(spark, tables_dir))
    add_crawls(history, read_table(spark, tables_dir, RECRAWLS), rank=2)
    return feed.states(history.rows())


def exported_records(spark: SparkSession, csv_path: str) -> DataFrame:
    """The records of a CSV snapshot as text (missing values null), with ``crawl_id`` and ``seq``."""
    columns = ", ".join(f"{c} string" for c in feed.RECORD_COLUMNS)
    return read_csv(spark, csv_path, f"seq bigint, {columns}, crawl_id bigint")


def load_incident_csv(spark: SparkSession, csv_path: str, table: str, location: str) -> DataFrame:
    """Replace ``table`` by the records of a CSV snapshot, typed; returns the stored rows.

    Text that is no integer, date or truth value where one belongs fails the load.  Coordinates
    that are no finite number become null.  The table's ``n_duplicates`` property says how
    many rows repeat an id.
    """
    def strict(name: str, pattern: str, kind: str):
        text = F.col(name)
        return F.when(text.rlike(pattern), text.cast(kind)).when(text.isNotNull(), F.raise_error(
            F.concat(F.lit(f"{name} can't be read as {kind}: "), text)).cast(kind))

    def number(name: str):
        value = F.when(is_numeric_text(name), strip_ws(name).try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    typed = {
        "id": strict("id", feed.INTEGER_TEXT, "bigint"), "year": strict("year", feed.INTEGER_TEXT, "int"),
        "date": parse_timestamp("date"), "latitude": number("latitude"), "longitude": number("longitude"),
        **{c: strict(c, r"^(?i:true|false)\z", "boolean") for c in ("arrest", "domestic")},
    }
    rows = exported_records(spark, csv_path).select(
        "crawl_id", "seq", *[typed.get(c, F.col(c)).alias(c) for c in feed.RECORD_COLUMNS])
    stored = replace_table(rows, table, location)
    repeated = profile.duplicate_count(stored, ["id"]).first()["n_duplicates"]
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('n_duplicates' = '{repeated}')")
    log.info("incident CSV load: %s rows repeat an id", repeated)
    return stored


def curated_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Curated incidents of a CSV snapshot; the first usable record of an id counts."""
    records = exported_records(spark, csv_path).withColumn("id", F.col("id").cast("bigint"))
    return cleaning.curated_incidents(records.withColumn("feed_offset", F.struct("crawl_id", "seq")))


def csv_incident_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the feed's records as CSV and load the raw incident table from those files."""
    base = fresh_folder(workspace(spark, tables_dir), "feed")
    feed_snapshot_csv(spark, tables_dir, max_rows=None, output=base)
    return load_incident_csv(spark, f"{base}/snapshot_csv", f"{_db(spark, tables_dir)}.exported_incidents",
                             fresh_folder(workspace(spark, tables_dir), "exported_incidents"))


def incident_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id revised by the feed: versions, update span, and district/category changes."""
    return feed.revisions(snapshot(spark, tables_dir), all_records(spark, tables_dir))
