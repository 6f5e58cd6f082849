"""Zero-filled daily counts with a rolling mean per group (the rolling report).

The report reproduces a particular definition that is easy to get subtly
wrong:

* the anchor is the latest day of the selected category in the data, not
  today; no matching rows gives an empty report;
* input covers the anchor and the 36 days before it, output the 29 days
  before it and the anchor itself;
* by default the date spine holds only days on which some district had a
  match, and the mean covers the current and six preceding *rows* of that
  spine (``spine="calendar"`` uses every calendar day instead);
* the NULL district is a group of its own but never matches the equi-join
  that fills counts, so its series is all zeros unless ``null_safe=True``;
* means are rounded half away from zero to two decimals.

Only the per-day counts are shuffled; everything after them has the size
of the date x district grid, which the lookback bounds to 37 dates per
district.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_category(df: DataFrame, col: str, value: str, case_sensitive: bool = False) -> DataFrame:
    """Rows whose ``col`` equals ``value``; case is ignored unless ``case_sensitive``.

    A case-sensitive test is a plain equality that Parquet can use to skip data.
    """
    if case_sensitive:
        return df.where(F.col(col) == F.lit(value))
    return df.where(F.lower(F.col(col)) == F.lit(value.lower()))


def latest_date(df: DataFrame, ts_col: str) -> DataFrame:
    """One row: ``latest_day``, the latest calendar day of ``ts_col`` (NULL when empty)."""
    return df.agg(F.max(F.to_date(ts_col)).alias("latest_day"))


def trailing_days(df: DataFrame, date_col: str, anchor, days: int, inclusive: bool) -> DataFrame:
    """Days relative to ``anchor``: ``>= anchor - days`` if inclusive, else ``> anchor - days``."""
    bound = F.date_sub(anchor if not isinstance(anchor, dt.date) else F.lit(anchor), days)
    return df.where(F.col(date_col) >= bound) if inclusive else df.where(F.col(date_col) > bound)


def daily_counts(df: DataFrame, ts_col: str, keys: list[str], id_col: str) -> DataFrame:
    """Non-null ids per calendar day and key; a NULL key is a group of its own."""
    return df.groupBy(F.to_date(ts_col).alias("crime_date"), *keys).agg(
        F.count(id_col).alias("daily_count")
    )


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def rolling_average(df: DataFrame, value_col: str, keys: list[str], order_col: str,
                    rows: int = 7, scale: int = 2) -> DataFrame:
    """Mean of the current and ``rows - 1`` preceding rows per key, rounded half up.

    The mean is taken over decimals so that rounding sees the exact quotient.
    """
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(rows - 1), Window.currentRow)
    mean = F.avg(F.col(value_col).cast("decimal(20,0)")).over(w)
    return df.withColumn("rolling_avg_7d", F.round(mean, scale).cast("double"))


def sort_report(df: DataFrame, keys: list[str], key: str = "district", date_col: str = "crime_date") -> DataFrame:
    """Group keys ascending, the district as text with NULL first, then date descending."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys], F.asc_nulls_first(key), F.desc(date_col))


def dense_grid(counts: DataFrame, groups: list[str], key: str, spine: str = "observed",
               lookback_days: int = 36) -> DataFrame:
    """Every spine date x key pair per group: ``groups, anchor, key, crime_date``.

    ``spine="observed"`` uses the dates present in ``counts``; ``"calendar"``
    every day from ``anchor - lookback_days`` to the anchor.  A group's date
    list is bounded by its lookback window, so it is one small array.
    """
    if spine == "observed":
        dates = counts.groupBy(*groups, "anchor").agg(
            F.array_sort(F.collect_set("crime_date")).alias("dates")
        )
    elif spine == "calendar":
        dates = counts.select(*groups, "anchor").distinct().select(
            *groups, "anchor",
            F.sequence(F.date_sub("anchor", lookback_days), F.col("anchor")).alias("dates"),
        )
    else:
        raise ValueError("spine must be 'observed' or 'calendar'")
    keys = counts.select(*groups, key).distinct()
    return keys.join(dates, groups).select(*groups, "anchor", key, F.explode("dates").alias("crime_date"))


def fill_missing(grid: DataFrame, counts: DataFrame, groups: list[str], key: str,
                 value_col: str = "daily_count", null_safe: bool = False) -> DataFrame:
    """Left-join ``counts`` onto ``grid`` by group, date and key; a miss becomes 0.

    With ``null_safe=False`` a NULL key never matches (its series is zeros).
    """
    c = counts.select(
        *[F.col(g).alias(f"_c_{g}") for g in groups],
        F.col("crime_date").alias("_c_date"), F.col(key).alias("_c_key"), F.col(value_col).alias("_c_n"),
    )
    on = [F.col(g) == F.col(f"_c_{g}") for g in groups] + [F.col("crime_date") == F.col("_c_date")]
    on.append(F.col(key).eqNullSafe(F.col("_c_key")) if null_safe else F.col(key) == F.col("_c_key"))
    return grid.join(c, on, "left").select(
        *groups, "anchor", "crime_date", key,
        F.coalesce(F.col("_c_n"), F.lit(0)).cast("bigint").alias(value_col),
    )


def _report_from_counts(
    counts: DataFrame,
    groups: list[str],
    key: str,
    rows: int,
    report_days: int,
    lookback_days: int,
    spine: str,
    null_safe: bool,
) -> DataFrame:
    """Grid, zero fill, rolling mean and trim for counts that carry an ``anchor`` column.

    ``counts`` has ``groups``, ``anchor``, ``crime_date``, ``key`` and
    ``daily_count`` and already covers only each group's lookback window.
    """
    grid = dense_grid(counts, groups, key, spine, lookback_days)
    filled = fill_missing(grid, counts, groups, key, null_safe=null_safe)
    averaged = rolling_average(filled, "daily_count", [*groups, key], "crime_date", rows=rows)
    trimmed = trailing_days(averaged, "crime_date", F.col("anchor"), report_days, inclusive=False)
    return trimmed.select(*groups, "crime_date", key, "daily_count", "rolling_avg_7d")


def with_anchor(df: DataFrame, group_col: str, date_col: str = "crime_date") -> DataFrame:
    """Attach each group's latest ``date_col`` as ``anchor`` (one row per group, joined by key)."""
    anchors = df.groupBy(group_col).agg(F.max(date_col).alias("anchor"))
    return df.join(anchors, group_col)


def rolling_report(
    df: DataFrame,
    ts_col: str = "occurrence_date",
    key: str = "district",
    id_col: str = "id",
    category_col: str = "primary_type",
    category: str = "THEFT",
    rows: int = 7,
    report_days: int = 30,
    lookback_days: int = 36,
    spine: str = "observed",
    null_safe: bool = False,
) -> DataFrame:
    """The zero-filled rolling report for one category, sorted for display.

    Columns: ``crime_date, district, daily_count, rolling_avg_7d``.  It is
    the grouped report with one constant group: the anchor is taken from the
    per-day counts inside the same query, so the input is read once and no
    value passes through the driver.
    """
    matched = filter_category(df, category_col, category).withColumn("_group", F.lit(category))
    report = _grouped_report(matched, "_group", ts_col, key, id_col, rows, report_days,
                             lookback_days, spine, null_safe).drop("_group")
    if key != "district":
        report = report.withColumnRenamed(key, "district")
    return sort_report(report, [])


def _grouped_report(df: DataFrame, group_col: str, ts_col: str, key: str, id_col: str, rows: int,
                    report_days: int, lookback_days: int, spine: str, null_safe: bool) -> DataFrame:
    """Unsorted grouped report (see :func:`rolling_report_by_group`)."""
    per_day = df.groupBy(group_col, F.to_date(ts_col).alias("crime_date"), key).agg(
        F.count(id_col).alias("daily_count")
    )
    return _report_from_days(per_day, group_col, key, rows, report_days, lookback_days, spine, null_safe)


def _report_from_days(per_day: DataFrame, group_col: str, key: str, rows: int = 7, report_days: int = 30,
                      lookback_days: int = 36, spine: str = "observed", null_safe: bool = False) -> DataFrame:
    counts = trailing_days(with_anchor(per_day, group_col), "crime_date", F.col("anchor"),
                           lookback_days, inclusive=True)
    return _report_from_counts(counts, [group_col], key, rows, report_days, lookback_days, spine, null_safe)


def rolling_report_from_days(days: DataFrame, category: str = "THEFT") -> DataFrame:
    """:func:`rolling_report` from kept counts: ``primary_type, crime_date, district, daily_count``."""
    per_day = (filter_category(days, "primary_type", category).groupBy("crime_date", "district")
               .agg(F.sum("daily_count").alias("daily_count")).withColumn("_group", F.lit(category)))
    return sort_report(_report_from_days(per_day, "_group", "district").drop("_group"), [])


def rolling_report_by_group(
    df: DataFrame,
    group_col: str = "category",
    ts_col: str = "occurrence_date",
    key: str = "district",
    id_col: str = "id",
    rows: int = 7,
    report_days: int = 30,
    lookback_days: int = 36,
    spine: str = "observed",
    null_safe: bool = False,
) -> DataFrame:
    """The rolling report for every value of ``group_col`` at once, each with its own anchor.

    Rows are first counted per group, day and key (combined on the map side,
    so a group holding most rows is no hot task); anchors come from those
    counts and join back to them, never to the rows.  No group's rows reach
    the driver.
    """
    report = _grouped_report(df, group_col, ts_col, key, id_col, rows, report_days,
                             lookback_days, spine, null_safe)
    return sort_report(report, [group_col], key)
