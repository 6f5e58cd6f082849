"""Allow or block URLs by rules, and by a learned model where no rule applies.

A rule is a host and the beginning of a path, such as ``example.org/en/``.  It holds for
the host and all its subdomains, and the longest rule that fits decides.  The model
is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs.  Everything runs inside Spark's JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for a null or one without ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(c, F.lit("")) for c in (
        F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, rule)`` that fits, as a struct ``rule, verdict``, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def ngrams(text: Column, mark: str, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """All character n-grams of the text between ``^`` and ``$``, each led by ``mark``."""
    def of_size(framed: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(framed) - (n - 1))
        found = F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))
        return F.when(F.length(framed) >= n, found).otherwise(F.array().cast("array<string>"))

    return let(F.concat(F.lit("^"), text, F.lit("$")), lambda framed: F.concat(*[of_size(framed, n) for n in sizes]))


def _terms(url: Column) -> Column:
    host, path = host_and_path(url)
    return F.concat(ngrams(host, "h:"), ngrams(path, "p:"))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on ``url`` and ``blocked`` (1 or 0); rows without a label are left out."""
    rows = labelled.where("blocked is not null").select(_terms(F.col("url")).alias("terms"),
                                                        F.col("blocked").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(rows.coalesce(1))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """Judge every row: ``page_id, host, path, rule, verdict``.

    ``rule`` is null where the model decided.  Null, empty and malformed URLs have an empty
    host and path, and the model judges those too; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), _terms(F.col("url")).alias("terms"))
    found = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(parts).select(
        "page_id", "host", "path", found["rule"].alias("rule"), F.coalesce(found["verdict"], learned).alias("verdict"))
