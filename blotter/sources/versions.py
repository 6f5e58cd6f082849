"""A table of record versions that takes new ones at the cost of the records they touch.

Under ``folder``:

* ``table/bucket=<b>``: all versions, split into ranges of ``bucket_width`` ids.  New
  versions rewrite only the ranges of their ids.  Ids grow with time and
  sources revise recent records, so those are few;
* ``layout``: the width and the columns chosen at first, kept from then on.

``mark`` adds columns that say what each version means among all versions of its id, such
as whether it is the latest one.  It must give the same result whatever order
versions come in, and again when one comes twice; so does the table then.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import checkpoint_root, fresh_folder
from blotter.sources.tables import is_complete


class VersionTable:
    def __init__(self, spark: SparkSession, folder: str, mark: Callable[[DataFrame], DataFrame], bucket_width: int = 100_000):
        checkpoint_root(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.mark = mark
        self.bucket_width = int(bucket_width)
        if is_complete(spark, self.path):
            self._read_layout()

    def _read_layout(self) -> None:
        layout = self.spark.read.parquet(f"{self.folder}/layout").first()
        self.bucket_width = layout["bucket_width"]
        self.schema = StructType.fromJson(json.loads(layout["columns"]))

    @property
    def path(self) -> str:
        return f"{self.folder}/table"

    def _bucket(self) -> Column:
        return F.floor(F.col("id") / self.bucket_width).cast("bigint")

    def create(self, versions: DataFrame) -> None:
        """Store the first versions (once; a restart keeps the table it finds)."""
        if is_complete(self.spark, self.path):
            return
        start = self.mark(versions).withColumn("bucket", self._bucket())
        self.spark.createDataFrame([(self.bucket_width, start.schema.json())], "bucket_width bigint, columns string") \
            .write.mode("overwrite").parquet(f"{self.folder}/layout")
        # Range partitioning by id gives each task a contiguous id range, so it writes files for few buckets.
        start.repartitionByRange("id").write.mode("overwrite").partitionBy("bucket").parquet(self.path)
        self._read_layout()

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stage(self, versions: DataFrame, path: str, also: DataFrame | None = None) -> DataFrame:
        """Write all touched buckets, as they will be, to ``path``; returns the rows that they hold now.

        ``also`` has ``bucket``: buckets whose marks change though they get no version.
        """
        # Written once: the new versions give both the touched buckets and the merge.
        new = versions.withColumn("bucket", self._bucket()).checkpoint()
        touched = new.select("bucket")
        touched = touched if also is None else touched.union(also.select("bucket"))
        stored = self.rows()
        old = stored.where(F.col("bucket").isin([r["bucket"] for r in touched.distinct().collect()]))
        kept = [c for c in new.columns if c in stored.columns and c != "bucket"]
        merged = self.mark(old.select(kept).unionByName(new.select(kept)))
        merged.withColumn("bucket", self._bucket()).write.mode("overwrite").parquet(path)
        return old

    def publish(self, path: str) -> None:
        """Put staged buckets in place of the stored ones; doing it again changes nothing."""
        self.spark.read.parquet(path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("bucket").parquet(self.path)

    def merge(self, versions: DataFrame) -> None:
        """Add versions in any order; ones that are there already change nothing."""
        path = fresh_folder(f"{self.folder}/staged", "merge")
        self.stage(versions, path)
        self.publish(path)
