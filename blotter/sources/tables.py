"""Reading the input tables: one Parquet file (or folder) per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose writer finished.

    Spark marks that with an empty file; a write that was interrupted, or still runs, has none.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def finished_copy(spark: SparkSession, folder: str) -> str | None:
    """The path of a complete table directly under ``folder``, if there is one."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return min((f.getPath().getParent().toString() for f in found or []), default=None)


def version_of(table: DataFrame) -> str:
    """A digest of the files under ``table``: it changes when they do.  No column is read."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("*")).alias("h")).first()
    return f"{state.n}-{(state.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate batches, keeping duplicates and aligning columns by name.

    A column missing from one batch is NULL in its rows, which is how a feed
    whose records carry different keys becomes one table.
    """
    if not frames:
        raise ValueError("union_batches needs at least one DataFrame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
