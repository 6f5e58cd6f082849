"""Stored tables: create, replace, validate-and-reload, query.

Tables are external Parquet tables registered in the session catalog at an
explicit location, so they live in shared storage rather than in a
per-process warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import fresh_folder


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS`` (optionally at a location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def replace_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Replace a table, schema included, with the rows of ``df``; return the stored table."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


class ValidationError(ValueError):
    """Raised before writing when rows break the table's key or width rules."""


def validate_rows(df: DataFrame, key: str, max_lengths: dict[str, int]) -> dict:
    """Check for NULL or repeated keys and over-long text in one shuffle.

    Returns the measured figures; raises :class:`ValidationError` on failure.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.max(F.length(c)).alias(f"len_{c}") for c in max_lengths],
    )
    totals = per_key.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("max_per_key"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        *[F.max(f"len_{c}").alias(f"len_{c}") for c in max_lengths],
    ).first().asDict()
    problems = []
    if totals["null_keys"]:
        problems.append(f"{key} is NULL")
    if totals["max_per_key"] > 1:
        problems.append(f"{key} repeats")
    for c, limit in max_lengths.items():
        got = totals[f"len_{c}"]
        if got is not None and got > limit:
            problems.append(f"{c} longer than {limit} characters ({got})")
    if problems:
        raise ValidationError("; ".join(problems))
    return totals


def reload_table(
    df: DataFrame,
    table: str,
    path: str,
    key: str,
    max_lengths: dict[str, int] | None = None,
) -> DataFrame:
    """Validate, create the keyed table if absent, empty it and load the rows.

    The rows are written once, to a new folder under ``path``; the table moves there
    only if they pass the checks, so a failed load leaves it as it was, and a
    result read before keeps its own files.
    """
    spark = df.sparkSession
    folder = fresh_folder(path, "rows")
    df.write.parquet(folder)
    stored = spark.read.schema(df.schema).parquet(folder)
    validate_rows(stored, key, max_lengths or {})
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(stored)}) USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return stored


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL text (CTEs included) over the catalog and return the result."""
    return spark.sql(sql)
