"""The operators with production parameters, each over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)``.  Tokenizer definitions come from the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import alignment, chunks, decontaminate, hamming, lines, packing, pseudonyms, quality, records, simhash, similar
from blotter.llm.tokens import tokenizer_bytes, tokenizer_file
from blotter.session import checkpoint_root, fresh_folder
from blotter.sources.tables import read_table

GOOD = 2


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades from the labels: 0 toxic, 1 of poor quality, 2 good."""
    labels = read_table(spark, tables_dir, "labels").where("toxic is not null and quality is not null")
    return labels.select("doc_id", F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, GOOD).otherwise(1).alias("grade"))


def grade_model(spark: SparkSession, tables_dir: str) -> quality.GradeModel:
    return quality.train_grades(read_table(spark, tables_dir, "documents"), ratings(spark, tables_dir))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and whether that contaminates it."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced; the key is the setting ``blotter.pseudonym.key``."""
    key = spark.conf.get("blotter.pseudonym.key", "not a secret: set blotter.pseudonym.key")
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def token_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, and return the index read off the files."""
    folder = fresh_folder(f"{checkpoint_root(spark)}/blotter/llm", "token-records")
    records.write_records(read_table(spark, tables_dir, "documents"), f"{folder}/records",
                          tokenizer_file("byte_bpe_50k.json"), end=2)
    return records.write_index(spark, f"{folder}/records", f"{folder}/offsets").select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "position")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  end=1, with_ids=False).drop("ids")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected grade, its probability of being good, and whether to keep it."""
    scored = quality.grade_documents(read_table(spark, tables_dir, "documents"), grade_model(spark, tables_dir), GOOD)
    return scored.withColumn("keep", F.col("tail_probability") >= 0.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by their sign codes, of every twentieth one."""
    codes = hamming.sign_codes(read_table(spark, tables_dir, "embeddings"))
    return hamming.nearest_codes(codes, codes.where("vec_id % 20 = 0"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunks.drop_repeated_passages(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, links and a digest of each document's tokens in two vocabularies, side by side."""
    return alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model"),
        alignment.DESCRIPTION)


def documents_sharing_most_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word runs in common."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
