"""Connected components of a link table, in Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.staging import stored


def connected(links: DataFrame) -> DataFrame:
    """Give every node of ``links (a long, b long)`` the smallest node it can reach: ``node, root``.

    Alternates two steps until nothing changes, which takes about the logarithm of
    the longest chain: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Both are a grouped minimum joined to the
    links, so a node with very many links is split like any skewed join.  Each
    round is a stored table; the driver sees only its row count and checksum.
    """
    tree = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .distinct())
    seen = None
    while True:
        tree = stored(tree, "components")
        state = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return tree
        seen = state
        both = tree.union(tree.select("root", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(low, "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        tree = (larger.join(low, "node").where(F.col("root") != F.col("low")).select("root", "low")
                .union(low).toDF("node", "root").distinct())
