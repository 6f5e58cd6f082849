"""Profiles of raw incident rows: missing values, repeats and district balance.

Each profile is one aggregation pipeline.  Distinct-content counts group on
the full row first and then on the id, so both shuffles combine partial
results on the map side and a hot id never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.incident import coordinate_status, is_missing_token, normalize_district


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def missing_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_missing, pct_missing`` (unrounded).

    Missing means NULL or exactly a missing-value token; malformed text is not
    missing.  ``pct_missing`` is NULL when there are no rows.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing_token(c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
        for i, c in enumerate(cols)
    ])).alias("p")
    return totals.select("n_rows", stacked).select(
        "p.column_name",
        "n_rows",
        F.col("p.n_missing").cast("bigint").alias("n_missing"),
        F.when(F.col("n_rows") > 0, F.col("p.n_missing") * 100.0 / F.col("n_rows")).alias("pct_missing"),
    )


def duplicate_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key (``n_duplicates``), 0 for an empty input."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"))


def _content_groups(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Distinct row contents (all columns but ``order_col``; NULL equals NULL)."""
    content = [c for c in df.columns if c != order_col]
    valid = coordinate_status("latitude", "longitude") == "ok"
    return df.groupBy(*content).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(order_col).alias("first_offset"),
        F.min(F.when(valid, F.col(order_col))).alias("kept_offset"),
    )


def repeat_summary(df: DataFrame, id_col: str = "id", order_col: str = "feed_offset") -> DataFrame:
    """One row: ``n_rows, n_ids, n_duplicates, n_exact_repeats``."""
    content = [c for c in df.columns if c != order_col]
    per_content = df.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_content.groupBy(id_col).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("n_contents"),
    ).select(
        "n_rows",
        "n_ids",
        (F.col("n_rows") - F.col("n_ids")).alias("n_duplicates"),
        (F.col("n_rows") - F.col("n_contents")).alias("n_exact_repeats"),
    )


def duplicate_id_report(df: DataFrame, id_col: str = "id", order_col: str = "feed_offset") -> DataFrame:
    """Ids on two or more rows: row and version counts, first row, and the row cleaning keeps."""
    per_content = _content_groups(df, id_col, order_col)
    per_id = per_content.groupBy(id_col).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("first_offset").alias("first_offset"),
        F.min("kept_offset").alias("kept_offset"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def coordinate_quality_by_district(df: DataFrame) -> DataFrame:
    """Per normalised district: rows, missing and unusable coordinates, and their shares."""
    missing = is_missing_token("latitude") | is_missing_token("longitude")
    unusable = coordinate_status("latitude", "longitude") != "ok"
    g = df.groupBy(normalize_district("district").alias("district")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(unusable).alias("n_unusable"),
    )
    return g.select(
        "district", "n_rows", "n_missing", "n_unusable",
        (F.col("n_missing") * 100.0 / F.col("n_rows")).alias("pct_missing"),
        (F.col("n_unusable") * 100.0 / F.col("n_rows")).alias("pct_unusable"),
    )


def district_shares(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Each district's share of rows before and after cleaning (NULL district included)."""
    r = raw.groupBy(normalize_district("district").alias("district")).agg(F.count(F.lit(1)).alias("raw_rows"))
    c = curated.groupBy(F.col("district").alias("c_district")).agg(F.count(F.lit(1)).alias("curated_rows"))
    joined = r.join(c, r["district"].eqNullSafe(c["c_district"]), "full_outer").select(
        F.coalesce(F.col("district"), F.col("c_district")).alias("district"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("curated_rows"), F.lit(0)).cast("bigint").alias("curated_rows"),
    )
    # The two grand totals are scalars; a window over the small per-district
    # table carries them without a join.
    from pyspark.sql import Window

    everything = Window.partitionBy(F.lit(0))
    out = joined.select(
        "district", "raw_rows", "curated_rows",
        (F.col("raw_rows") / F.sum("raw_rows").over(everything)).alias("raw_share"),
        (F.col("curated_rows") / F.sum("curated_rows").over(everything)).alias("curated_share"),
    )
    return out.withColumn("share_diff", F.col("curated_share") - F.col("raw_share"))
