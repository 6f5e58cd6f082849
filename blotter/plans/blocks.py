"""Each library operator run on its own over the input tables.

The jobs in :mod:`blotter.plans.incidents`, :mod:`blotter.plans.feed` and
:mod:`blotter.plans.mail` compose many operators; the functions here apply
one operator (with the inputs it needs) so that it can be timed, checked and
explained by itself.  Each takes ``(spark, tables_dir)`` and returns a
DataFrame whose work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import incident as fi
from blotter.functions import text as ft
from blotter.functions.tokens import whitespace_chunks
from blotter.operators import cleaning, email, feed, profile, ranking, timeseries
from blotter.plans.feed import feed_pages
from blotter.plans.incidents import _db, curated_rows, current_curated, snapshot
from blotter.plans.mail import parsed_emails
from blotter.session import fresh_folder, workspace
from blotter.sources.catalog import query_table
from blotter.sources.csv import read_csv, write_csv
from blotter.sources import tables as table_io

THEFT = "THEFT"


# -- sources and sinks ------------------------------------------------------------

def paged_json_source(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """Records of every recorded crawl, replayed with the paging rules (``max_rows`` limits ``seq``)."""
    return feed.feed_records(feed_pages(spark, tables_dir), max_rows)


def json_records_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status-200 page's JSON array as rows, one text column per key."""
    return feed.records_to_table(feed.distinct_pages(feed_pages(spark, tables_dir)))


def _exported_snapshot(spark: SparkSession, tables_dir: str) -> str:
    """Write the snapshot as headed CSV to a new folder, so earlier exports stay readable."""
    path = fresh_folder(workspace(spark, tables_dir), "snapshot_csv")
    write_csv(snapshot(spark, tables_dir), path)
    return path


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the snapshot as headed CSV and return it as read back with the snapshot's schema."""
    snap = snapshot(spark, tables_dir)
    path = _exported_snapshot(spark, tables_dir)
    return read_csv(spark, path, schema=snap.schema, missing_to_null=False)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the snapshot's CSV export as text columns, missing-value tokens as NULL."""
    return read_csv(spark, _exported_snapshot(spark, tables_dir))


_DAILY_SQL = """
WITH theft AS (
  SELECT CAST(occurrence_date AS DATE) AS crime_date, district
  FROM {table}
  WHERE lower(primary_type) = 'theft'
)
SELECT crime_date, district, count(*) AS n_thefts
FROM theft
GROUP BY crime_date, district
"""


def table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL text with a CTE run on the stored curated table: thefts per day and district."""
    current_curated(spark, tables_dir)
    return query_table(spark, _DAILY_SQL.format(table=f"{_db(spark, tables_dir)}.curated_incidents"))


# -- projections, filters, predicates ----------------------------------------------

# The seven columns the curated table starts from, with the occurrence time renamed.
RENAMES = {
    "id": "id", "case_number": "case_number", "date": "occurrence_date", "primary_type": "primary_type",
    "district": "district", "latitude": "latitude", "longitude": "longitude",
}


def select_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.select_rename(snapshot(spark, tables_dir), RENAMES)


def coordinate_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows whose coordinates are numeric and within the world's bounds."""
    return cleaning.filter_coordinates(snapshot(spark, tables_dir))


def category_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated theft rows, case ignored."""
    return timeseries.filter_category(curated_rows(spark, tables_dir), "primary_type", THEFT)


def _theft_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    theft = category_filter(spark, tables_dir).withColumn("category", F.lit(THEFT))
    return theft.groupBy("category", F.to_date("occurrence_date").alias("crime_date"), "district").agg(
        F.count("id").alias("daily_count"))


def anchor_cross_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theft day counts with the latest theft day attached to every row."""
    return timeseries.with_anchor(_theft_counts(spark, tables_dir), "category")


def trailing_days_filter(spark: SparkSession, tables_dir: str, days: int = 36) -> DataFrame:
    """Theft day counts on or after the anchor minus ``days``."""
    return timeseries.trailing_days(anchor_cross_join(spark, tables_dir), "crime_date",
                                    F.col("anchor"), days, inclusive=True)


def conditional_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows whose missing ``location`` is filled from usable coordinates only."""
    rows = cleaning.with_coordinates(snapshot(spark, tables_dir).select("id", "feed_offset", "latitude",
                                                                        "longitude", "location"))
    lat = fi.round_coordinate(F.col("lat_value"))
    lon = fi.round_coordinate(F.col("lon_value"))
    filled = cleaning.backfill(rows, "location", fi.point_wkt(lat, lon), F.col("coord_status") == "ok")
    return filled.select("id", "feed_offset", "latitude", "longitude", "location")


def min_length_filter(spark: SparkSession, tables_dir: str, min_chars: int = 10) -> DataFrame:
    """Cleaned bodies of at least ``min_chars`` characters."""
    good, _ = email.split_errors(parsed_emails(spark, tables_dir))
    cleaned = good.select("path", ft.clean_body("raw_body").alias("Cleaned_Body"))
    return cleaning.filter_min_length(cleaned, "Cleaned_Body", min_chars)


# -- joins -----------------------------------------------------------------------

def date_group_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observed theft date x district pair of the lookback window."""
    counts = trailing_days_filter(spark, tables_dir)
    return timeseries.dense_grid(counts, ["category"], "district")


def zero_fill_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The theft grid with each pair's count, 0 where none (NULL district never matches)."""
    counts = trailing_days_filter(spark, tables_dir)
    grid = timeseries.dense_grid(counts, ["category"], "district")
    return timeseries.fill_missing(grid, counts, ["category"], "district")


# -- aggregations ------------------------------------------------------------------

def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest theft day (one row)."""
    return timeseries.latest_date(category_filter(spark, tables_dir), "occurrence_date")


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null theft ids per day and district over the whole history."""
    return timeseries.daily_counts(category_filter(spark, tables_dir), "occurrence_date", ["district"], "id")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct districts of the curated incidents."""
    return timeseries.distinct_values(curated_rows(spark, tables_dir), ["district"])


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot row per id: the one with the smallest ``feed_offset``."""
    return cleaning.dedupe_first(snapshot(spark, tables_dir), ["id"], "feed_offset")


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_count(snapshot(spark, tables_dir), ["id"])


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.row_count(snapshot(spark, tables_dir))


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thefts per district over the whole curated history (NULL district left out)."""
    return ranking.group_totals(daily_counts(spark, tables_dir), "district", "daily_count")


# -- windows, sorts, limits ----------------------------------------------------------

def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-row rolling mean of daily theft counts per district over the whole history."""
    return timeseries.rolling_average(daily_counts(spark, tables_dir), "daily_count", ["district"], "crime_date")


def first_n(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    """The ``n`` snapshot rows with the lowest ids."""
    return ranking.first_n(snapshot(spark, tables_dir), [F.col("id"), F.col("feed_offset")], n)


# -- set operations -----------------------------------------------------------------

def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows and replayed feed records as one table, columns aligned by name."""
    snap = snapshot(spark, tables_dir).select(*[F.col(c).cast("string").alias(c) for c in feed.RECORD_COLUMNS],
                                              "feed_offset")
    records = feed.feed_records(feed_pages(spark, tables_dir))
    return table_io.union_batches([snap, records])


# -- scalar functions -----------------------------------------------------------------

def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    return snap.select("feed_offset", "date", fi.parse_timestamp("date").alias("occurrence_date"))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    return snap.select("feed_offset", fi.coordinate_value("latitude").alias("latitude"),
                       fi.coordinate_value("longitude").alias("longitude"))


def round_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    return snap.select("feed_offset",
                       fi.round_coordinate(fi.coordinate_value("latitude")).alias("latitude"),
                       fi.round_coordinate(fi.coordinate_value("longitude")).alias("longitude"))


def normalize_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    return snap.select("feed_offset", "district", fi.normalize_district("district").alias("district_code"))


def day_arithmetic(spark: SparkSession, tables_dir: str, days: int = 36) -> DataFrame:
    rows = curated_rows(spark, tables_dir)
    day = fi.day_of("occurrence_date")
    return rows.select("id", day.alias("crime_date"), fi.days_before(day, days).alias("lookback_start"))


def make_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = round_coordinates(spark, tables_dir)
    return rows.select("feed_offset", fi.make_point("latitude", "longitude").alias("location"),
                       fi.point_wkt("latitude", "longitude").alias("location_wkt"))


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = email.split_errors(parsed_emails(spark, tables_dir))
    return good.select("path", ft.normalize_whitespace(F.coalesce("raw_body", F.lit(""))).alias("Body"))


# -- email and text -----------------------------------------------------------------------

def email_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_emails(spark, tables_dir).select("path", "Date", "From", "To", "reason")


def email_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_emails(spark, tables_dir).select("path", "raw_body", "reason")


def _rule(spark: SparkSession, tables_dir: str, rule) -> DataFrame:
    good, _ = email.split_errors(parsed_emails(spark, tables_dir))
    return good.select("path", rule(F.coalesce("raw_body", F.lit(""))).alias("body"))


def strip_forward_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(spark, tables_dir, ft.strip_forward_headers)


def strip_disclaimers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(spark, tables_dir, ft.strip_disclaimers)


def strip_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(spark, tables_dir, ft.strip_signature)


def strip_signoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule(spark, tables_dir, ft.strip_signoff)


def clean_email_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five cleaning rules, short results kept (the length filter is separate)."""
    return _rule(spark, tables_dir, ft.clean_body)


def sliding_window_chunks(spark: SparkSession, tables_dir: str, window: int = 400,
                          overlap: int = 50) -> DataFrame:
    """Each cleaned email with its array of word windows (not yet one row per window)."""
    cleaned = email.clean_email_table(parsed_emails(spark, tables_dir))
    return cleaned.select("path", whitespace_chunks("Cleaned_Body", window, overlap).alias("chunks"))
