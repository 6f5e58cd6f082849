"""Intermediate tables that cut a long plan, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.session import checkpoint_root, fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new folder under ``spark.checkpoint.dir`` and read them from there.

    Later stages then survive a lost executor without running ``df`` again.
    """
    spark = df.sparkSession
    path = fresh_folder(f"{checkpoint_root(spark)}/blotter/staged", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
