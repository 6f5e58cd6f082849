"""Incident jobs over an input folder holding ``incident_snapshot.parquet``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
store something (raw and curated tables, layouts) write under the session's
checkpoint folder (see :mod:`blotter.session`) and return the stored rows as
read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning, forecast, layout, profile, ranking, series, timeseries
from blotter.session import database_name, fresh_folder, workspace
from blotter.sources.catalog import ensure_database, reload_table, replace_table
from blotter.sources.staging import stored
from blotter.sources.tables import finished_copy, read_table, version_of

log = logging.getLogger(__name__)

SNAPSHOT = "incident_snapshot"
BUSY_BLOCK = 100_000  # incidents without coordinates on one block that a task takes at once


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT)


def curated_rows(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Curated incidents computed in the plan (no write)."""
    return cleaning.curated_incidents(snapshot(spark, tables_dir), extra)


def _db(spark: SparkSession, tables_dir: str) -> str:
    db = database_name(tables_dir)
    ensure_database(spark, db, f"{workspace(spark, tables_dir)}/catalog")
    return db


# -- loads -------------------------------------------------------------------

def raw_incident_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw incident table (every row, ``date`` parsed strictly).

    Also measures how many rows repeat an id; the figure is logged and kept
    in the table's ``n_duplicates`` property.
    """
    db = _db(spark, tables_dir)
    table = f"{db}.raw_incidents"
    stored = replace_table(cleaning.raw_incidents(snapshot(spark, tables_dir)), table,
                           fresh_folder(workspace(spark, tables_dir), "raw_incidents"))
    n_dup = profile.duplicate_count(stored, ["id"]).first()["n_duplicates"]
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('n_duplicates' = '{n_dup}')")
    log.info("raw incident load: %s rows repeat an id", n_dup)
    return stored


def raw_duplicates(spark: SparkSession, tables_dir: str) -> int:
    """``n_duplicates`` of the last raw load."""
    db = database_name(tables_dir)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {db}.raw_incidents").collect()}
    return int(props["n_duplicates"])


def curated_incident_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and reload the keyed curated incident table; return it as stored."""
    table = f"{_db(spark, tables_dir)}.curated_incidents"
    stored = reload_table(
        curated_rows(spark, tables_dir),
        table,
        f"{workspace(spark, tables_dir)}/curated_incidents",
        key="id",
        max_lengths=cleaning.CURATED_MAX_LENGTHS,
    )
    version = version_of(snapshot(spark, tables_dir))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('snapshot' = '{version}')")
    return stored


def current_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored curated table, loaded first if it is missing or the snapshot has changed."""
    table = f"{_db(spark, tables_dir)}.curated_incidents"
    if spark.catalog.tableExists(table):
        of = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("snapshot")
        if of == version_of(snapshot(spark, tables_dir)):
            return spark.table(table)
    return curated_incident_load(spark, tables_dir)


def curated_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row the curated load leaves out, with its reason."""
    return cleaning.curated_rejects(snapshot(spark, tables_dir))


# -- rolling reports ------------------------------------------------------------

def theft_rolling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report, computed from the stored curated table."""
    return timeseries.rolling_report(current_curated(spark, tables_dir))


def rolling_report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theft report on a full calendar spine (a true seven-day mean)."""
    return timeseries.rolling_report(curated_rows(spark, tables_dir), spine="calendar")


def rolling_report_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theft report in which incidents without a district form a real series."""
    return timeseries.rolling_report(curated_rows(spark, tables_dir), null_safe=True)


def rolling_report_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling report for every category at once, each with its own anchor."""
    rows = curated_rows(spark, tables_dir).withColumn("category", F.upper("primary_type"))
    return timeseries.rolling_report_by_group(rows, "category")


def top_k_districts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Districts of the theft report ranked by total thefts in the reported window."""
    report = timeseries.rolling_report(curated_rows(spark, tables_dir))
    totals = ranking.group_totals(report, "district", "daily_count")
    return ranking.top_k_groups(totals, "district", "total", k).select("district", "total", "rank")


def top_district_series(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Report rows of the ``k`` districts with the most thefts: the chart's data."""
    report = timeseries.rolling_report(curated_rows(spark, tables_dir))
    top = ranking.top_k_groups(ranking.group_totals(report, "district", "daily_count"), "district", "total", k)
    kept = ranking.keep_groups(report, top, "district").select(*report.columns)
    return timeseries.sort_report(kept, [])


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per calendar day, upper-cased category and district (no zero rows)."""
    rows = curated_rows(spark, tables_dir)
    return rows.groupBy(
        F.to_date("occurrence_date").alias("crime_date"),
        F.upper("primary_type").alias("category"),
        "district",
    ).agg(F.count(F.lit(1)).alias("n_incidents"))


def latest_date_by_category(spark: SparkSession, tables_dir: str, lookback_days: int = 36) -> DataFrame:
    """Each category's latest day (its report anchor), size, and rows in its lookback."""
    per_day = daily_category_counts(spark, tables_dir).groupBy("category", "crime_date").agg(
        F.sum("n_incidents").alias("n")
    )
    anchors = per_day.groupBy("category").agg(
        F.max("crime_date").alias("latest_day"), F.sum("n").cast("bigint").alias("n_incidents")
    )
    recent = (
        per_day.join(anchors, "category")
        .where(F.col("crime_date") >= F.date_sub("latest_day", lookback_days))
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("n_recent"))
    )
    return anchors.join(recent, "category").select("category", "latest_day", "n_incidents", "n_recent")


# -- profiles --------------------------------------------------------------------

def incident_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, rows repeating an id, and rows repeating a whole row."""
    return profile.repeat_summary(snapshot(spark, tables_dir))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id on more than one row, its versions, and the row cleaning keeps."""
    return profile.duplicate_id_report(snapshot(spark, tables_dir))


def coordinate_missing_profile(spark: SparkSession, tables_dir: str,
                               columns: tuple[str, ...] = ("latitude", "longitude")) -> DataFrame:
    """Share of raw rows whose coordinate text is missing, per column."""
    return profile.missing_profile(snapshot(spark, tables_dir), list(columns))


def missing_coordinates_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether missing or unusable coordinates cluster in some districts."""
    return profile.coordinate_quality_by_district(snapshot(spark, tables_dir))


def original_vs_treated_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's share of incidents before and after cleaning."""
    return profile.district_shares(snapshot(spark, tables_dir), curated_rows(spark, tables_dir))


def outside_area_points(spark: SparkSession, tables_dir: str, lat_min, lat_max, lon_min, lon_max) -> DataFrame:
    """Curated incidents whose point lies outside the inclusive box that the data should cover."""
    return points_outside(curated_rows(spark, tables_dir), lat_min, lat_max, lon_min, lon_max)


def points_outside(df: DataFrame, lat_min, lat_max, lon_min, lon_max) -> DataFrame:
    """Rows whose latitude or longitude lies outside the inclusive box."""
    lat, lon = F.col("latitude"), F.col("longitude")
    lo_lat, hi_lat = layout._coordinate_literal(lat_min), layout._coordinate_literal(lat_max)
    lo_lon, hi_lon = layout._coordinate_literal(lon_min), layout._coordinate_literal(lon_max)
    inside = (lat >= lo_lat) & (lat <= hi_lat) & (lon >= lo_lon) & (lon <= hi_lon)
    return df.where(~inside).select("id", "district", "latitude", "longitude")


def block_coordinate_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates for incidents with none usable, from the mean of their block's incidents.

    Donor means are aggregated per block before they meet the targets, and only those
    of the targets' blocks are kept.  A block with very many targets is dealt over several tasks.
    """
    snap = snapshot(spark, tables_dir)
    from blotter.functions.incident import coordinate_status

    rows = snap.select("id", "feed_offset", "block", (coordinate_status("latitude", "longitude") == "ok").alias("ok"))
    per_id = rows.groupBy("id").agg(
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.min(F.struct("feed_offset", "block")).alias("first"),
    )
    targets = stored(per_id.where(F.col("any_ok") == 0).select("id", F.col("first.block").alias("block")), "backfill-targets")
    donors = cleaning.curated_incidents(snap, extra=("block",)).groupBy("block").agg(
        F.count(F.lit(1)).alias("n_donors"),
        *[(F.sum(c).cast("double") / F.count(c)).alias(c) for c in ("latitude", "longitude")],
    )
    # A block's means are copied once per BUSY_BLOCK targets, and each target takes one copy by its id.
    blocks = targets.groupBy("block").agg(F.floor(F.count("*") / BUSY_BLOCK + 1).alias("parts"))
    salted_donors = donors.join(blocks, "block").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    salted_targets = targets.join(F.broadcast(blocks.where("parts > 1")), "block", "left").select(
        "id", "block", F.when(F.col("block").isNull(), F.xxhash64("id")).otherwise(part).alias("_salt"))
    out = salted_targets.join(salted_donors, ["block", "_salt"], "left")
    return out.select(
        "id", "block",
        F.coalesce(F.col("n_donors"), F.lit(0)).cast("bigint").alias("n_donors"),
        "latitude", "longitude",
    )


def arrest_share_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of curated incidents that ended in an arrest, per district and category.

    One aggregation over the curated rows (map-side combined); ``arrest`` is
    the snapshot's text flag, true when it reads ``true`` in any case.
    """
    rows = curated_rows(spark, tables_dir, extra=("arrest",))
    made = F.lower(F.trim("arrest")) == "true"
    per_group = rows.groupBy("district", F.upper("primary_type").alias("category")).agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count_if(made).alias("n_arrests"),
    )
    return per_group.withColumn("arrest_share", F.col("n_arrests") / F.col("n_incidents"))


def district_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per district, category and week (Monday start) against the week before.

    ``n_prev_week`` counts the preceding calendar week (0 when it had none);
    the comparison is an equi-join of the weekly counts on the shifted week,
    so no window orders a district's whole history in one task.
    """
    rows = curated_rows(spark, tables_dir)
    weekly = rows.where(F.col("occurrence_date").isNotNull()).groupBy(
        "district", F.upper("primary_type").alias("category"),
        F.to_date(F.date_trunc("week", "occurrence_date")).alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("n_incidents"))
    prev = weekly.select(
        F.col("district").alias("_d"), F.col("category").alias("_c"),
        F.date_add("week_start", 7).alias("_w"), F.col("n_incidents").alias("_n"),
    )
    on = [F.col("district").eqNullSafe(F.col("_d")), F.col("category") == F.col("_c"),
          F.col("week_start") == F.col("_w")]
    joined = weekly.join(prev, on, "left")
    n_prev = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "district", "category", "week_start", F.col("n_incidents").cast("bigint").alias("n_incidents"),
        n_prev.alias("n_prev_week"), (F.col("n_incidents") - n_prev).cast("bigint").alias("change"),
    )


# -- layouts -------------------------------------------------------------------

def _layout(spark: SparkSession, tables_dir: str, name: str, write: Callable[[DataFrame, str], None]) -> str:
    """Folder of a layout of the curated incidents, written once for each state of the snapshot.

    Jobs that start before the first copy is finished each write their own.
    """
    folder = f"{workspace(spark, tables_dir)}/{name}/{version_of(snapshot(spark, tables_dir))}"
    path = finished_copy(spark, folder)
    if path is None:
        path = fresh_folder(folder, "copy")
        write(curated_rows(spark, tables_dir), path)
    return path


def incidents_by_month_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store curated incidents split by occurrence month; return the stored rows."""
    path = _layout(spark, tables_dir, "incidents_by_month",
                   lambda rows, to: layout.write_time_clustered(rows, to, "occurrence_date"))
    rows = layout.with_period(curated_rows(spark, tables_dir), "occurrence_date")
    return spark.read.schema(layout.layout_schema(rows, "period")).parquet(path)


def incidents_in_period(spark: SparkSession, tables_dir: str,
                        start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Curated incidents with ``start <= occurrence_date < end`` from the month layout.

    The default range is the last quarter of 2024.
    """
    stored = incidents_by_month_layout(spark, tables_dir)
    return layout.in_time_range(stored, "occurrence_date", start or dt.datetime(2024, 10, 1),
                                end or dt.datetime(2025, 1, 1))


def incidents_geo_cells(spark: SparkSession, tables_dir: str, cell_deg: str = "0.01") -> DataFrame:
    """Store curated incidents clustered by grid cell; return the stored rows."""
    return spark.read.parquet(_layout(spark, tables_dir, f"incidents_geo_cells-{cell_deg}",
                                      lambda rows, to: layout.write_geo_clustered(rows, to, cell_deg=cell_deg)))


def incidents_in_box(spark: SparkSession, tables_dir: str, lat_min=41.85, lat_max=41.95,
                     lon_min=-87.70, lon_max=-87.60, cell_deg: str = "0.01") -> DataFrame:
    """Curated incidents inside an inclusive box, read from the cell layout."""
    return layout.in_box(incidents_geo_cells(spark, tables_dir, cell_deg),
                         lat_min, lat_max, lon_min, lon_max, cell_deg=cell_deg)


def grid_cell_counts(spark: SparkSession, tables_dir: str, cell_deg: str = "0.01") -> DataFrame:
    """Incidents, thefts and distinct districts per grid cell."""
    cells = layout.with_grid_cells(curated_rows(spark, tables_dir), "latitude", "longitude", cell_deg)
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count_if(F.upper("primary_type") == "THEFT").alias("n_theft"),
        F.count_distinct("district").alias("n_districts"),
    )


# -- patterns and forecasts ------------------------------------------------------------

def incident_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of one category within about 100 metres and 14 days of one another, joined into series."""
    return series.incident_series(curated_rows(spark, tables_dir))


def theft_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's thefts one day ahead beside the seven-day mean; both error sums are logged and stored."""
    path = fresh_folder(workspace(spark, tables_dir), "theft_forecast")
    forecast.count_forecast(curated_rows(spark, tables_dir)).write.parquet(f"{path}/forecast")
    rows = spark.read.parquet(f"{path}/forecast")
    forecast.forecast_errors(rows).write.parquet(f"{path}/errors")
    log.info("theft forecast, squared errors: %s", spark.read.parquet(f"{path}/errors").first().asDict())
    return rows
