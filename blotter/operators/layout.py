"""Stored layouts that make time-range and bounding-box reads cheap.

* Time: one folder per period (``period=yyyy-MM``), rows range-partitioned
  and sorted by time inside each, so a range read prunes whole folders and
  Parquet min/max statistics skip row groups inside the ones it opens.
* Space: rows range-partitioned and sorted by a fixed grid cell, so each file
  covers a narrow band of cells and a box read skips files and row groups
  whose coordinate ranges miss the box.

Range partitioning (not hash partitioning on the period or cell) keeps a hot
month or a hot cell from landing in one task: a busy key is split across
several files by the sort columns that follow it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.functions.incident import grid_cell

PERIOD_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}
PERIOD_PY = {"year": "%Y", "month": "%Y-%m", "day": "%Y-%m-%d"}


def with_period(df: DataFrame, ts_col: str, grain: str = "month", period_col: str = "period") -> DataFrame:
    return df.withColumn(period_col, F.date_format(F.col(ts_col), PERIOD_FORMATS[grain]))


def write_time_clustered(df: DataFrame, path: str, ts_col: str, grain: str = "month",
                         period_col: str = "period") -> None:
    """Write ``df`` split into one folder per period, sorted by ``ts_col`` inside."""
    out = with_period(df, ts_col, grain, period_col)
    (
        out.repartitionByRange(F.col(period_col), F.col(ts_col))
        .sortWithinPartitions(period_col, ts_col)
        .write.mode("overwrite")
        .partitionBy(period_col)
        .parquet(path)
    )


def layout_schema(df: DataFrame, partition_col: str) -> StructType:
    """Schema to read a partitioned layout back with the partition column as text."""
    fields = [f for f in df.schema.fields if f.name != partition_col]
    return StructType([*fields, StructField(partition_col, StringType())])


def in_time_range(df: DataFrame, ts_col: str, start: dt.datetime, end: dt.datetime, grain: str = "month",
                  period_col: str = "period") -> DataFrame:
    """Rows with ``start <= ts < end``; only the periods the range overlaps are listed."""
    if end <= start:
        return df.where(F.lit(False))
    fmt = PERIOD_PY[grain]
    first = start.strftime(fmt)
    last = (end - dt.timedelta(microseconds=1)).strftime(fmt)
    return df.where(
        (F.col(period_col) >= F.lit(first)) & (F.col(period_col) <= F.lit(last))
        & (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end))
    )


def with_grid_cells(df: DataFrame, lat: str, lon: str, cell_deg: str = "0.01") -> DataFrame:
    return df.withColumn("cell_lat", grid_cell(lat, cell_deg)).withColumn("cell_lon", grid_cell(lon, cell_deg))


def write_geo_clustered(df: DataFrame, path: str, lat: str = "latitude", lon: str = "longitude",
                        cell_deg: str = "0.01") -> None:
    """Write ``df`` with ``cell_lat``/``cell_lon`` columns, clustered by cell."""
    out = with_grid_cells(df, lat, lon, cell_deg)
    (
        out.repartitionByRange("cell_lat", "cell_lon", lat, lon)
        .sortWithinPartitions("cell_lat", "cell_lon", lat, lon)
        .write.mode("overwrite")
        .parquet(path)
    )


def _coordinate_literal(value) -> F.Column:
    """A literal of the stored coordinate type when exact, else an exact wider decimal.

    Matching the column's type keeps the comparison pushable to Parquet.
    """
    d = Decimal(str(value))
    if d == d.quantize(Decimal("0.000001")) and abs(d) < 1000:
        return F.lit(d.quantize(Decimal("0.000001"))).cast("decimal(9,6)")
    return F.lit(d)


def in_box(df: DataFrame, lat_min, lat_max, lon_min, lon_max,
           lat: str = "latitude", lon: str = "longitude", cell_deg: str = "0.01") -> DataFrame:
    """Rows inside an inclusive latitude/longitude box from a cell-clustered layout."""
    step = Decimal(str(cell_deg))
    cells = []
    if Decimal(str(lat_min)) <= Decimal(str(lat_max)) and Decimal(str(lon_min)) <= Decimal(str(lon_max)):
        # The cell range implied by the box: an extra pushable bigint filter.
        cells = [
            F.col("cell_lat").between(int((Decimal(str(lat_min)) / step).__floor__()),
                                      int((Decimal(str(lat_max)) / step).__floor__())),
            F.col("cell_lon").between(int((Decimal(str(lon_min)) / step).__floor__()),
                                      int((Decimal(str(lon_max)) / step).__floor__())),
        ]
    cond = (
        (F.col(lat) >= _coordinate_literal(lat_min)) & (F.col(lat) <= _coordinate_literal(lat_max))
        & (F.col(lon) >= _coordinate_literal(lon_min)) & (F.col(lon) <= _coordinate_literal(lon_max))
    )
    for c in cells:
        cond = cond & c
    return df.where(cond)
