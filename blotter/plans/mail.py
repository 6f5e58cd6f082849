"""Mail jobs over an input folder holding ``mail_files.parquet``.

Export jobs parse the files once into a stored Parquet table under the
session's checkpoint folder, then write their CSV and quarantine from it
and return the stored rows.  Audit jobs parse in the plan and aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import email, ranking, search
from blotter.session import checkpoint_root, fresh_folder, workspace
from blotter.sources.csv import write_csv
from blotter.sources.maildir import maildir_text as decode_files
from blotter.sources.maildir import read_maildir
from blotter.sources.tables import is_complete, read_table, version_of

MAIL_FILES = "mail_files"


def mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MAIL_FILES)


def parsed_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed mail files in the plan (no write)."""
    return email.parse_emails(mail_files(spark, tables_dir).select("path", "content"))


def stored_parse(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Parse every file once into ``<base>/parsed``, quarantine the rejects, return the stored rows."""
    parsed_emails(spark, tables_dir).write.parquet(f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    email.split_errors(parsed)[1].write.parquet(f"{base}/rejects")
    return parsed


def _export_folder(spark: SparkSession, tables_dir: str, output: str | None) -> str:
    """Where a run exports to: a new folder, so earlier results stay readable."""
    return output or fresh_folder(workspace(spark, tables_dir), "mail")


def maildir_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mail file decoded to text, empty and hidden files included."""
    return decode_files(mail_files(spark, tables_dir).select("path", "content"))


def email_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export ``Date, From, To, Body`` as CSV, quarantine rejects, return the rows with path."""
    base = _export_folder(spark, tables_dir, output)
    rows = email.email_table(stored_parse(spark, tables_dir, base))
    write_csv(rows.select("Date", "From", "To", "Body"), f"{base}/emails_csv")
    return rows


def clean_email_table(spark: SparkSession, tables_dir: str, min_chars: int = 10,
                      output: str | None = None) -> DataFrame:
    """Export cleaned bodies of at least ``min_chars`` as CSV; quarantine rejects."""
    base = _export_folder(spark, tables_dir, output)
    email.clean_email_table(stored_parse(spark, tables_dir, base), min_chars).write.parquet(f"{base}/clean_emails")
    cleaned = spark.read.parquet(f"{base}/clean_emails")
    write_csv(cleaned.select("Date", "From", "To", "Cleaned_Body"), f"{base}/clean_emails_csv")
    return cleaned


def _stored_chunks(windows: DataFrame, path: str) -> DataFrame:
    """Store each email once with its windows; return one row per window."""
    windows.write.parquet(path)
    return email.explode_chunks(windows.sparkSession.read.parquet(path), "windows")


def email_chunks(spark: SparkSession, tables_dir: str, window: int = 400, overlap: int = 50,
                 keep_body: bool = True, output: str | None = None) -> DataFrame:
    """Every cleaned body cut into overlapping word windows, one row per window, exported as compressed CSV."""
    base = _export_folder(spark, tables_dir, output)
    cleaned = email.clean_email_table(parsed_emails(spark, tables_dir))
    chunks = _stored_chunks(email.email_windows(cleaned, window, overlap, keep_body), f"{base}/chunks")
    write_csv(chunks.drop("path"), f"{base}/chunks_csv", compression="zstd")
    return chunks


def maildir_to_chunks(spark: SparkSession, root: str, window: int = 400, overlap: int = 50,
                      output: str | None = None) -> DataFrame:
    """From a mail directory to language-model input: list, parse, clean and cut every file under ``root``.

    Gives the rows of :func:`email_chunks` with each file's path below ``root``, and exports
    them as compressed CSV.  Files that can't be read or parsed are kept in the table ``rejects``
    with the reason, beside the export.
    """
    base = output or fresh_folder(f"{checkpoint_root(spark)}/blotter", "maildir")
    files = read_maildir(spark, root, f"{base}/listing", prefix="")
    email.parse_read_files(files).write.parquet(f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    email.split_errors(parsed)[1].write.parquet(f"{base}/rejects")
    chunks = _stored_chunks(email.email_windows(email.clean_email_table(parsed), window, overlap), f"{base}/chunks")
    write_csv(chunks.drop("path", "chunk_index"), f"{base}/chunks_csv", compression="zstd")
    return chunks


def email_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail files that cannot become an email row, with the reason."""
    _, rejected = email.split_errors(parsed_emails(spark, tables_dir))
    return rejected


def email_text_preview(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of the email export by path, each body cut to 200 characters plus '...'."""
    table = email.email_table(parsed_emails(spark, tables_dir))
    return ranking.preview(table, "Body", [F.col("path")], rows=rows, keep=("path", "From"))


def email_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters, words and windows of every cleaned email."""
    return email.token_counts(email.clean_email_table(parsed_emails(spark, tables_dir)))


def cleaning_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many emails each cleaning rule changes, and how many end too short."""
    return email.cleaning_rule_hits(parsed_emails(spark, tables_dir))


def mailbox_chunk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox: files, rejects, clean emails, windows and words."""
    return email.mailbox_summary(parsed_emails(spark, tables_dir))


def chunk_token_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of words per window."""
    return email.chunk_token_quantiles(email.clean_email_table(parsed_emails(spark, tables_dir)))


QUESTIONS = ("gas pipeline capacity", "credit risk approval", "storage outage forecast")


def chunk_index(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the chunks' term index; built only if the mail has changed since the last one."""
    base = f"{workspace(spark, tables_dir)}/chunk-index-{version_of(mail_files(spark, tables_dir))}"
    for attempt in count():  # an interrupted build is left alone
        path = f"{base}-{attempt}"
        if is_complete(spark, f"{path}/totals"):
            return path
        try:
            chunks = email.email_chunks(email.clean_email_table(parsed_emails(spark, tables_dir)), keep_body=False)
            chunks.select("path", "chunk_index", "Chunks").write.parquet(f"{path}/chunks")
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            continue
        search.write_term_index(spark.read.parquet(f"{path}/chunks"), path)
        return path


def chunk_search(spark: SparkSession, tables_dir: str, queries: Sequence[str] = QUESTIONS, k: int = 10) -> DataFrame:
    """The chunks that best answer each keyword question."""
    return search.search_chunks(spark, chunk_index(spark, tables_dir), queries, k)
