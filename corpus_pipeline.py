"""From raw documents to packed training sequences, one operator per stage.

Every stage works on all that the one before it kept, and its result is written
to shared storage before the next begins, so a lost executor repeats tasks of one
stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontaminate, jobs, lines, packing, quality, simhash
from blotter.llm.staging import stored
from blotter.llm.tokens import tokenizer_file
from blotter.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic and poor documents go."""
    return quality.select_documents(docs, jobs.grade_model(spark, tables_dir), jobs.GOOD)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of several lines or many words stay only where they stand first."""
    return lines.drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with benchmark passages go."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids, and their places in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end=1)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("decontamination", drop_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
