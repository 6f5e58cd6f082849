"""Plan checks: no Python where Spark expressions suffice, partitioned windows, pruned scans."""

from __future__ import annotations

import re

import pytest

from blotter.operators import email, timeseries
from blotter.plans import incidents, mail
from tests.conftest import tables_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(df):
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_curated_rows_and_reports_stay_on_the_jvm(spark):
    folder = tables_dir("sf0.01")
    curated = incidents.curated_rows(spark, folder)
    assert_no_python(curated)
    assert_no_python(timeseries.rolling_report(curated))
    assert_no_python(incidents.rolling_report_by_category(spark, folder))
    assert_no_python(incidents.top_district_series(spark, folder))


def test_cleaning_stays_on_the_jvm(spark, tmp_path):
    folder = tables_dir("sf0.01")
    path = str(tmp_path / "parsed")
    mail.parsed_emails(spark, folder).write.parquet(path)
    parsed = spark.read.parquet(path)
    assert_no_python(email.clean_email_table(parsed))
    assert_no_python(email.email_chunks(email.clean_email_table(parsed)))


def test_every_window_has_a_partition_key(spark):
    folder = tables_dir("sf0.01")
    for df in (incidents.theft_rolling_report(spark, folder), incidents.rolling_report_by_category(spark, folder),
               incidents.rolling_report_calendar(spark, folder)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
        assert specs
        for spec in specs:
            assert not spec.strip().startswith("ORDER BY") and not spec.strip().startswith("specifiedwindowframe"), spec


def test_curated_scan_reads_only_needed_columns(spark):
    plan = plan_of(incidents.curated_rows(spark, tables_dir("sf0.01")))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"id", "feed_offset", "case_number", "date", "primary_type", "district", "latitude", "longitude"}


def test_mail_is_parsed_once(spark):
    """Rejecting files doesn't copy the parser into the filter."""
    from blotter.operators import email
    from blotter.plans import mail

    cleaned = email.email_chunks(email.clean_email_table(mail.parsed_emails(spark, tables_dir("sf0.001"))))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") < 80 and plan.count("makeValid") == 1


@pytest.mark.parametrize("job", [
    "min_length_filter", "mailbox_chunk_summary", "email_parse_rejects", "email_token_counts", "clean_email_table", "email_text_preview"])
def test_mail_is_parsed_without_python_workers(spark, job):
    """Their memory would grow with the files of a batch."""
    from blotter.plans import blocks

    folder = tables_dir("sf0.001")
    if job == "clean_email_table":  # the job itself returns stored rows
        plan = plan_of(email.clean_email_table(mail.parsed_emails(spark, folder)))
    else:
        plan = plan_of(getattr(blocks if job == "min_length_filter" else mail, job)(spark, folder))
    assert "makeValid" in plan and "Python" not in plan
