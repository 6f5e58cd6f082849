"""Keyword search over text chunks through a stored term index.

The index has a row for each term of each chunk, sorted by term, so a search reads
only the files and row groups that hold its terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TERM = r"[\p{L}\p{Nd}]+"
CHUNKS = 5_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # usual settings of the BM25 score


def terms_of(text: Column) -> Column:
    """All terms of a text in order: its longest runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower)


def _counted(terms: str) -> Column:
    """``term, times`` of each distinct term of a sorted array, where equal terms stand together."""
    begins = F.transform(terms, lambda t, i: F.when((i == 0) | (t != F.get(terms, i - 1)), i))

    def count(found: Column) -> Column:
        return F.transform(found, lambda at, k: F.struct(
            F.get(terms, at).alias("term"), (F.coalesce(F.get(found, k + 1), F.size(terms)) - at).cast("bigint").alias("times")))

    return F.transform(F.array(F.filter(begins, lambda i: i.isNotNull())), count)[0]


def write_term_index(chunks: DataFrame, path: str) -> None:
    """Store ``term, path, chunk_index, times, length`` and the totals of ``path, chunk_index, Chunks``."""
    spark = chunks.sparkSession
    terms = chunks.select("path", "chunk_index", F.sort_array(terms_of(F.col("Chunks"))).alias("terms"))
    counted = (terms.select("path", "chunk_index", F.size("terms").alias("length"), F.explode(_counted("terms")).alias("t"))
               .select("t.term", "path", "chunk_index", "length", "t.times"))
    # A term of very many chunks goes on over several files, and no task sorts the terms of more than CHUNKS chunks or so.
    tasks = chunks.count() // CHUNKS
    more = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    counted.repartitionByRange(*more, "term", "path").sortWithinPartitions("term", "path").write.parquet(f"{path}/terms")
    lengths = spark.read.parquet(f"{path}/terms").groupBy("path", "chunk_index").agg(F.first("length").alias("length"))
    (lengths.agg(F.sum("length").alias("total_length")).crossJoin(chunks.agg(F.count("*").alias("n_chunks")))  # one row each
     .write.parquet(f"{path}/totals"))


def search_chunks(spark: SparkSession, index: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best chunks of each query: ``query, rank, path, chunk_index, score``.

    The score is BM25.  Case, word order and repeated words of a query don't matter.  Chunks
    without any of its terms are left out; ties rank by path, then by ``chunk_index``.
    """
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(terms_of(F.col("query")))).alias("term")))
    wanted = [r.term for r in asked.select("term").distinct().collect()]  # as many as the caller wrote
    postings = spark.read.parquet(f"{index}/terms").where(F.col("term").isin(wanted))
    held = postings.groupBy("term").agg(F.count("*").alias("df"))
    totals = spark.read.parquet(f"{index}/totals").first()
    n = totals.n_chunks
    mean = (totals.total_length or 0) / max(n, 1) or 1.0
    weights = asked.join(held, "term").select("query", "term", F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight"))
    damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean)
    part = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + damped)
    scores = postings.join(F.broadcast(weights), "term").groupBy("query", "path", "chunk_index").agg(F.sum(part).alias("score"))
    # Spark keeps each task's best k before the rows of a query meet.
    order = Window.partitionBy("query").orderBy(F.round("score", 9).desc(), "path", "chunk_index")
    return (scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", "path", "chunk_index", "score"))
