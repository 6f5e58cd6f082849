"""Incident jobs against their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from blotter.plans import blocks
from blotter.plans import blocks_sql as bsql
from blotter.plans import feed as feed_jobs
from blotter.plans import incidents
from blotter.plans import incidents_sql as sql
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("curated_incident_load", incidents.curated_incident_load, sql.CURATED_INCIDENT_LOAD_SQL),
    ("curated_rejects", incidents.curated_rejects, sql.CURATED_REJECTS_SQL),
    ("daily_category_counts", incidents.daily_category_counts, sql.DAILY_CATEGORY_COUNTS_SQL),
    ("latest_date_by_category", incidents.latest_date_by_category, sql.LATEST_DATE_BY_CATEGORY_SQL),
    ("incident_duplicate_count", incidents.incident_duplicate_count, sql.INCIDENT_DUPLICATE_COUNT_SQL),
    ("duplicate_id_report", incidents.duplicate_id_report, sql.DUPLICATE_ID_REPORT_SQL),
    ("coordinate_missing_profile", incidents.coordinate_missing_profile, sql.COORDINATE_MISSING_PROFILE_SQL),
    ("missing_coordinates_by_district", incidents.missing_coordinates_by_district,
     sql.MISSING_COORDINATES_BY_DISTRICT_SQL),
    ("original_vs_treated_shares", incidents.original_vs_treated_shares, sql.ORIGINAL_VS_TREATED_SHARES_SQL),
    ("grid_cell_counts", incidents.grid_cell_counts, sql.GRID_CELL_COUNTS_SQL),
    ("outside_area_points",
     lambda s, d: incidents.outside_area_points(s, d, 41.64, 42.03, -87.94, -87.52), sql.OUTSIDE_AREA_POINTS_SQL),
    ("block_coordinate_backfill", incidents.block_coordinate_backfill, sql.BLOCK_COORDINATE_BACKFILL_SQL),
    ("feed_crawl_audit", feed_jobs.feed_crawl_audit, sql.FEED_CRAWL_AUDIT_SQL),
    ("arrest_share_by_district", incidents.arrest_share_by_district, sql.ARREST_SHARE_BY_DISTRICT_SQL),
    ("district_weekly_trend", incidents.district_weekly_trend, sql.DISTRICT_WEEKLY_TREND_SQL),
    ("select_rename", blocks.select_rename, bsql.SELECT_RENAME_SQL),
    ("row_count", blocks.row_count, bsql.ROW_COUNT_SQL),
    ("duplicate_count", blocks.duplicate_count, bsql.DUPLICATE_COUNT_SQL),
    ("dedupe_keep_first", blocks.dedupe_keep_first, bsql.DEDUPE_KEEP_FIRST_SQL),
    ("distinct_values", blocks.distinct_values, bsql.DISTINCT_VALUES_SQL),
    ("daily_counts", blocks.daily_counts, bsql.DAILY_COUNTS_SQL),
    ("group_totals", blocks.group_totals, bsql.GROUP_TOTALS_SQL),
    ("latest_date", blocks.latest_date, bsql.LATEST_DATE_SQL),
    ("table_query", blocks.table_query, bsql.TABLE_QUERY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, query):
    assert_same_rows(job(spark, tables_dir(scale)), duck(scale), query)
