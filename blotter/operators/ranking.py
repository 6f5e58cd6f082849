"""Totals, top-k groups, and keeping the rows of selected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_totals(df: DataFrame, key: str, value_col: str, total_col: str = "total") -> DataFrame:
    """Sum of ``value_col`` per non-NULL ``key`` (a NULL key never qualifies)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value_col).cast("bigint").alias(total_col))


def top_k_groups(totals: DataFrame, key: str, total_col: str = "total", k: int = 5) -> DataFrame:
    """The ``k`` largest totals with a gapless ``rank``; ties go to the smaller key text.

    The limit is the feature: Spark plans it as a bounded top-k per partition,
    and the rank is numbered over at most ``k`` rows.
    """
    order = [F.desc(total_col), F.asc(key)]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def keep_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``groups`` (a small, bounded list)."""
    return df.join(F.broadcast(groups.select(key)), key, "left_semi")


def first_n(df: DataFrame, order_by: list, n: int) -> DataFrame:
    """The first ``n`` rows in an explicit order (a cap, off unless asked for)."""
    return df.orderBy(*order_by).limit(n)


def preview(df: DataFrame, text_col: str, order_by: list, rows: int = 5, chars: int = 200,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """First ``rows`` rows; ``preview`` = the first ``chars`` characters plus ``...`` always."""
    head = df.orderBy(*order_by).limit(rows)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return head.select(*keep, F.concat(F.substring(text, 1, chars), F.lit("...")).alias("preview"))
