"""Email rows from mail files: parse, clean, chunk, audit.

All steps are native Spark expressions, so a file is held by one row at a time.
Encoded words stay encoded and bodies are not decoded.

A multipart message's body is its first part's content after that part's
own headers.  When the first part is itself multipart the file cannot
become an email row; it is quarantined with ``reason = 'nested multipart'``
instead of being dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import clean_body, clean_steps, normalize_whitespace
from blotter.functions.tokens import chunk_count, chunk_sizes, whitespace_chunks, word_count
from blotter.operators.cleaning import filter_min_length
from blotter.sources.maildir import decoded_text

NESTED_MULTIPART = "nested multipart"

# Header lines of a message: a name of printable ASCII, a colon, a value that goes on
# over indented lines.  The possessive loops need no stack, however many lines match.
HEADERS = r"\A(?:[!-9;-~]++:[^\n]*+(?:\n[ \t][^\n]*+)*+(?:\n|\z))*+"
MULTIPART = r"(?i)\A\s*multipart/"
BOUNDARY = r"""(?i);\s*boundary\s*=\s*(?:"([^"]*)"|([^;\s"]+))"""


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header of that name (case ignored), NULL without one."""
    line = rf"(?i)(?:\A|\n){name}:[ \t]*+([^\n]*+(?:\n[ \t][^\n]*+)*+)"
    return F.when(headers.rlike(line), F.regexp_extract(headers, line, 1))


def split_message(text: Column) -> Column:
    """Struct ``headers, body``: the body begins after the first empty line, or at the
    first line that can't be a header."""
    def split(headers: Column) -> Column:
        rest = F.substring(text, F.length(headers) + 1, F.length(text))
        return F.struct(headers.alias("headers"), F.regexp_replace(rest, r"\A\n", "").alias("body"))

    return F.transform(F.array(F.regexp_extract(text, HEADERS, 0)), split)[0]


def boundary_of(headers: Column) -> Column:
    """Boundary of a multipart message, NULL for any other."""
    kind = header_value(headers, "content-type")
    found = F.concat(F.regexp_extract(kind, BOUNDARY, 1), F.regexp_extract(kind, BOUNDARY, 2))
    return F.when(kind.rlike(MULTIPART) & kind.rlike(BOUNDARY), found)


def first_part(body: Column, boundary: Column) -> Column:
    """Text between the first two delimiter lines, NULL without a delimiter."""
    line = F.concat(F.lit(r"--\Q"), boundary, F.lit(r"\E(?:--)?[ \t]*+"))
    pattern = F.concat(F.lit(r"(?s)(?:\A|\n)"), line, F.lit(r"(?:\n(?:(?=--)|(.*?))(?:(?:\A|(?<=\n)|\n)"), line,
                       F.lit(r"(?=\n|\z)|\z)|\z)"))
    return F.when(F.call_function("rlike", body, pattern), F.call_function("regexp_extract", body, pattern, F.lit(1)))


def parse_emails(mail_files: DataFrame, content_col: str = "content", keep: Sequence[Column] = ()) -> DataFrame:
    """``path, mailbox, Date, From, To, raw_body, reason`` for every mail file.

    ``reason`` is NULL for files that become an email row.  ``keep`` names further
    columns of ``mail_files`` to carry along.
    """
    text = F.coalesce(decoded_text(content_col), F.lit(""))
    files = mail_files.select("path", text.alias("text"), *keep)
    kept = [c for c in files.columns if c not in ("path", "text")]
    messages = files.select("path", *kept, split_message(F.col("text")).alias("m"))
    parts = messages.select("path", *kept, "m.*", boundary_of(F.col("m.headers")).alias("boundary")).select(
        "path", *kept, "headers", "body", F.when(F.col("boundary").isNotNull(), split_message(
            first_part(F.col("body"), F.col("boundary")))).alias("part"))
    nested = boundary_of(F.col("part.headers")).isNotNull()
    return parts.select(
        "path",
        F.get(F.split("path", "/"), F.lit(1)).alias("mailbox"),
        *[header_value(F.col("headers"), name).alias(name) for name in ("Date", "From", "To")],
        F.when(~nested, F.coalesce("part.body", "body")).alias("raw_body"),
        F.when(nested, F.lit(NESTED_MULTIPART)).alias("reason"),
        *kept,
    )


def parse_read_files(files: DataFrame) -> DataFrame:
    """:func:`parse_emails` for files read from a directory: one without content is rejected as unreadable."""
    unreadable = F.when(F.col("content").isNull(), "unreadable").alias("unreadable")
    return (parse_emails(files.select("path", "content"), keep=[unreadable])
            .withColumn("reason", F.coalesce("unreadable", "reason")).drop("unreadable"))


def split_errors(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejected)``: rows that parsed, and ``path, reason`` of the rest."""
    # Not plain filters: Spark would push them below the parse and run the parser again for them.
    no_reason = F.explode(F.filter(F.array("reason"), lambda r: r.isNull())).alias("reason")
    good = parsed.select(*[no_reason if c == "reason" else F.col(c) for c in parsed.columns])
    rejected = parsed.select("path", F.explode(F.filter(F.array("reason"), lambda r: r.isNotNull())).alias("reason"))
    return good, rejected


def email_table(parsed: DataFrame) -> DataFrame:
    """``path, Date, From, To, Body`` with the body whitespace-normalised; empty bodies stay."""
    good, _ = split_errors(parsed)
    return good.select("path", "Date", "From", "To",
                       normalize_whitespace(F.coalesce("raw_body", F.lit(""))).alias("Body"))


def clean_email_table(parsed: DataFrame, min_chars: int = 10) -> DataFrame:
    """``path, Date, From, To, Cleaned_Body``: cleaned bodies of at least ``min_chars``."""
    good, _ = split_errors(parsed)
    cleaned = good.select("path", "Date", "From", "To", clean_body("raw_body").alias("Cleaned_Body"))
    # Not a plain filter: see filter_min_length (the regexes run once per email).
    return filter_min_length(cleaned, "Cleaned_Body", min_chars)


def explode_chunks(df: DataFrame, chunks_col: str, index_col: str = "chunk_index",
                   out_col: str = "Chunks") -> DataFrame:
    """One row per array element with its position; parent columns repeat."""
    rest = [c for c in df.columns if c != chunks_col]
    return df.select(*rest, F.posexplode(chunks_col).alias(index_col, out_col)).withColumn(
        index_col, F.col(index_col).cast("int")
    )


def email_windows(cleaned: DataFrame, window: int = 400, overlap: int = 50, keep_body: bool = True,
                  chunker=None) -> DataFrame:
    """Every email with the array ``windows`` of its token windows.

    This is the form to store: a long email's body stands there once, not once per window.
    :func:`explode_chunks` makes the rows of :func:`email_chunks` of it.
    """
    chunker = chunker or (lambda c: whitespace_chunks(c, window, overlap))
    out = cleaned.withColumn("windows", chunker(F.col("Cleaned_Body")))
    return out if keep_body else out.drop("Cleaned_Body")


def email_chunks(cleaned: DataFrame, window: int = 400, overlap: int = 50, keep_body: bool = True,
                 chunker=None) -> DataFrame:
    """One row per token window of ``Cleaned_Body`` (``chunk_index``, ``Chunks``).

    ``chunker`` maps the body column to an array of window texts; the default
    counts space-separated words natively.  ``keep_body=False`` drops the
    parent body, which otherwise repeats on every window row.
    """
    return explode_chunks(email_windows(cleaned, window, overlap, keep_body, chunker), "windows")


def token_counts(cleaned: DataFrame, window: int = 400, overlap: int = 50) -> DataFrame:
    """``path, n_chars, n_tokens, n_chunks`` of every cleaned email."""
    n = word_count("Cleaned_Body")
    return cleaned.select(
        "path",
        F.length("Cleaned_Body").cast("int").alias("n_chars"),
        n.cast("int").alias("n_tokens"),
        chunk_count(n, window, overlap).alias("n_chunks"),
    )


RULES = ["forward_headers", "disclaimers", "signature", "signoff", "whitespace"]


def cleaning_rule_hits(parsed: DataFrame, min_chars: int = 10) -> DataFrame:
    """How many emails each cleaning rule changes, and how many end up too short."""
    good, _ = split_errors(parsed)
    steps = clean_steps("raw_body")
    changed = [F.count_if(steps[i + 1] != steps[i]).alias(rule) for i, rule in enumerate(RULES)]
    short = F.count_if(F.length(steps[-1]) < min_chars).alias("short")
    totals = good.agg(*changed, short)
    rules = [*RULES, "short"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_files")) for r in rules
    ])).alias("r")
    return totals.select(stacked).select("r.rule", "r.n_files")


def mailbox_summary(parsed: DataFrame, min_chars: int = 10, window: int = 400, overlap: int = 50) -> DataFrame:
    """Per mailbox: files, rejected files, clean emails, windows and tokens.

    One pass and one aggregation: a busy mailbox is combined on the map side.
    """
    body = clean_body("raw_body")
    accepted = F.col("reason").isNull() & (F.length(body) >= min_chars)
    n_tokens = word_count(body)
    per_file = parsed.select(
        "mailbox",
        F.col("reason").isNotNull().cast("int").alias("rejected"),
        accepted.cast("int").alias("accepted"),
        F.when(accepted, chunk_count(n_tokens, window, overlap)).alias("n_chunks"),
        F.when(accepted, n_tokens).alias("n_tokens"),
    )
    return per_file.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("rejected").cast("bigint").alias("n_rejected"),
        F.sum("accepted").cast("bigint").alias("n_emails"),
        F.coalesce(F.sum("n_chunks"), F.lit(0)).cast("bigint").alias("n_chunks"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def chunk_token_quantiles(cleaned: DataFrame, quantiles=(0.5, 0.9, 0.99, 1.0), window: int = 400,
                          overlap: int = 50, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of words per window (exact for ``q = 1.0``).

    Window sizes follow from each body's word count, so the windows' text is
    never built.  ``percentile_approx`` is a mergeable sketch: partial sketches
    combine across partitions with rank error at most ``1 / accuracy``.
    """
    sizes = cleaned.select(F.explode(chunk_sizes(word_count("Cleaned_Body"), window, overlap)).alias("x"))
    qs = [float(q) for q in quantiles]
    approx = [q for q in qs if q < 1.0]
    aggs = [F.count(F.lit(1)).alias("n"), F.max("x").alias("mx")]
    if approx:
        aggs.append(F.percentile_approx("x", approx, accuracy).alias("p"))
    totals = sizes.agg(*aggs)
    values = []
    for q in qs:
        v = F.col("mx") if q >= 1.0 else F.col("p").getItem(approx.index(q))
        values.append(F.struct(F.lit(q).alias("quantile"), v.cast("bigint").alias("n_tokens")))
    return totals.where(F.col("n") > 0).select(F.explode(F.array(*values)).alias("q")).select("q.*")
