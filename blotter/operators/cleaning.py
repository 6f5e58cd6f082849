"""Cleaning incident snapshots into the curated, keyed incident table.

The curated table keeps one row per incident id: the first row in input
order (smallest ``feed_offset``) whose coordinates are present and in range.
Every other snapshot row is accounted for by :func:`curated_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.incident import (
    NUMBER,
    WIDE_DECIMAL,
    WORLD,
    coordinate_status,
    coordinate_value,
    make_point,
    normalize_district,
    parse_timestamp,
    point_wkt,
    round_coordinate,
    strip_ws,
    within_bounds,
)

CURATED_COLUMNS = [
    "id", "case_number", "occurrence_date", "primary_type", "district",
    "latitude", "longitude", "location", "location_wkt",
]

# Widths the keyed table declares for its text columns.
CURATED_MAX_LENGTHS = {"case_number": 20, "primary_type": 100, "district": 10}


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapping's columns, in its order, renamed ``source -> target``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose coordinate text is numeric and within the world's bounds."""
    return df.where(coordinate_status(lat, lon) == "ok")


def dedupe_first(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Written as a grouped ``min`` over a struct led by the ordering column, so
    Spark combines partial minima before the shuffle: a key holding a large
    share of the rows is reduced on the map side instead of landing whole in
    one task.  ``order_col`` must be unique within a key for a deterministic
    result (``dropDuplicates`` keeps an arbitrary row and is not used).
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(order_col, *rest)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[f"_first.{c}" for c in [order_col, *rest]])


def curated_projection(extra: list[str] | tuple[str, ...] = ()) -> list[Column]:
    """Curated columns computed from snapshot text columns (plus pass-through extras)."""
    lat = round_coordinate(coordinate_value("latitude"))
    lon = round_coordinate(coordinate_value("longitude"))
    return [
        F.col("id"),
        F.col("case_number"),
        parse_timestamp("date").alias("occurrence_date"),
        F.col("primary_type"),
        normalize_district("district").alias("district"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        make_point(lat, lon).alias("location"),
        point_wkt(lat, lon).alias("location_wkt"),
        *[F.col(c) for c in extra],
    ]


def with_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
                     bounds=WORLD) -> DataFrame:
    """Add ``lat_value``, ``lon_value`` and ``coord_status``, each computed once per row.

    The same rules as :func:`coordinate_status` and :func:`coordinate_value`,
    staged over three projections (trimmed text, number test, value and
    status).  Each stage refers to the one below by column, and the optimizer
    does not merge projections that would repeat a regular expression, so a
    row's text is trimmed and matched once, not once per use.
    """
    keep = [F.col(c) for c in df.columns]
    trimmed = df.select(*keep, strip_ws(lat).alias("_lat_t"), strip_ws(lon).alias("_lon_t"))
    tested = trimmed.select(
        *keep, "_lat_t", "_lon_t",
        F.coalesce(F.col("_lat_t").rlike(NUMBER), F.lit(False)).alias("_lat_n"),
        F.coalesce(F.col("_lon_t").rlike(NUMBER), F.lit(False)).alias("_lon_n"),
    )
    lat_v = F.when(F.col("_lat_n"), F.col("_lat_t").try_cast(WIDE_DECIMAL))
    lon_v = F.when(F.col("_lon_n"), F.col("_lon_t").try_cast(WIDE_DECIMAL))
    valued = tested.select(*keep, "_lat_t", "_lon_t", "_lat_n", "_lon_n", lat_v.alias("lat_value"), lon_v.alias("lon_value"))
    lat_min, lat_max, lon_min, lon_max = bounds
    on_bound = F.col("lat_value").isin(lat_min, lat_max) | F.col("lon_value").isin(lon_min, lon_max)
    # The value is rounded far beyond any coordinate's digits; one that lands on a bound is tested as written.
    in_range = F.when(on_bound, within_bounds("_lat_t", lat_min, lat_max) & within_bounds("_lon_t", lon_min, lon_max)).otherwise(
        F.col("lat_value").between(F.lit(lat_min), F.lit(lat_max)) & F.col("lon_value").between(F.lit(lon_min), F.lit(lon_max)))
    status = (
        F.when(~(F.col("_lat_n") & F.col("_lon_n")), F.lit("missing_coordinates"))
        .when(F.coalesce(in_range, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("out_of_bounds"))
    )
    return valued.select(*keep, "lat_value", "lon_value", status.alias("coord_status"))


def curated_incidents(snapshot: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Clean, validate and deduplicate snapshot rows into curated rows.

    Per id, the survivor is its first *valid* row (smallest ``feed_offset``
    among rows with usable coordinates).  The choice is a grouped ``min`` of
    a struct led by ``feed_offset`` that is NULL for invalid rows: partial
    minima combine before the shuffle, so an id holding a large share of the
    rows is reduced on the map side, and there is no separate filter for the
    optimizer to push below the parsed coordinates.  ``extra`` snapshot
    columns (for example ``block`` or ``updated_on``) are carried along as
    they are.
    """
    carried = ["case_number", "date", "primary_type", "district",
               *[c for c in extra if c not in ("id", "feed_offset")]]
    needed = ["id", "feed_offset", *carried, "latitude", "longitude"]
    rows = with_coordinates(snapshot.select(*dict.fromkeys(needed)))
    packed = F.when(F.col("coord_status") == "ok",
                    F.struct("feed_offset", *dict.fromkeys(carried), "lat_value", "lon_value"))
    first = rows.groupBy("id").agg(F.min(packed).alias("_first")).where(F.col("_first").isNotNull())
    flat = first.select("id", *[F.col(f"_first.{c}").alias(c) for c in dict.fromkeys(carried)],
                        round_coordinate(F.col("_first.lat_value")).alias("latitude"),
                        round_coordinate(F.col("_first.lon_value")).alias("longitude"))
    return flat.select(
        "id", "case_number",
        parse_timestamp("date").alias("occurrence_date"),
        "primary_type",
        normalize_district("district").alias("district"),
        "latitude", "longitude",
        make_point("latitude", "longitude").alias("location"),
        point_wkt("latitude", "longitude").alias("location_wkt"),
        *[F.col(c) for c in extra],
    )


def curated_rejects(snapshot: DataFrame) -> DataFrame:
    """Every snapshot row the curated load leaves out, with the first reason that applies.

    Reasons: ``missing_coordinates``, ``out_of_bounds``, and ``duplicate_id``
    for a valid row whose id has a valid row with a smaller ``feed_offset``.
    Each snapshot row is either kept by :func:`curated_incidents` or here.

    Valid rows are first counted per ``(id, feed_offset)`` with their
    coordinates (copies share an offset, so a heavily copied row becomes one
    row with a count, combined on the map side).  The pairs that are not an
    id's first are found with an anti join on the pair itself, which spreads
    an id with many rows over many tasks, and each pair is then repeated as
    many times as it occurred.
    """
    rows = with_coordinates(snapshot.select("feed_offset", "id", "latitude", "longitude")).select(
        "feed_offset", "id", "latitude", "longitude", F.col("coord_status").alias("status"))
    invalid = rows.where(F.col("status") != "ok").select(
        "feed_offset", "id", "latitude", "longitude", F.col("status").alias("reason"))
    pairs = rows.where(F.col("status") == "ok").groupBy("id", "feed_offset", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"))
    firsts = pairs.groupBy("id").agg(F.min("feed_offset").alias("feed_offset"))
    later = pairs.join(firsts, ["id", "feed_offset"], "left_anti")
    repeated = later.select(F.explode(F.array_repeat(
        F.struct("feed_offset", "id", "latitude", "longitude"), F.col("n").cast("int"))).alias("r"))
    duplicates = repeated.select("r.*", F.lit("duplicate_id").alias("reason"))
    return invalid.unionByName(duplicates)


def raw_incidents(snapshot: DataFrame) -> DataFrame:
    """Every snapshot row, repeats kept, with ``date`` parsed strictly (bad text fails)."""
    return snapshot.withColumn("date", parse_timestamp("date"))


def backfill(df: DataFrame, col: str, value: Column, condition: Column) -> DataFrame:
    """Fill ``col`` with ``value`` only where it is NULL and ``condition`` holds."""
    return df.withColumn(col, F.when(F.col(col).isNull() & condition, value).otherwise(F.col(col)))


def filter_min_length(df: DataFrame, col: str, min_chars: int = 10) -> DataFrame:
    """Rows whose ``col`` has at least ``min_chars`` characters.

    Written as the explode of a zero-or-one element array rather than a
    filter: a filter would be pushed below the projection that computes
    ``col`` and evaluate that expression (for example the cleaning regexes) a
    second time; the generator keeps it computed once.
    """
    kept = F.filter(F.array(F.col(col)), lambda v: F.length(v) >= min_chars)
    return df.select(*[F.explode(kept).alias(c) if c == col else F.col(c) for c in df.columns])
