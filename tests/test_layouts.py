"""Stored layouts: range reads equal a brute-force filter, and the plans prune."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from blotter.plans import incidents
from tests.conftest import tables_dir

FOLDER = "sf0.01"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_read_equals_filter_and_prunes(spark):
    folder = tables_dir(FOLDER)
    curated = incidents.curated_rows(spark, folder).collect()
    start, end = dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1)
    got = incidents.incidents_in_period(spark, folder, start, end)
    want = {r["id"] for r in curated if r["occurrence_date"] is not None and start <= r["occurrence_date"] < end}
    rows = got.collect()
    assert {r["id"] for r in rows} == want and len(rows) == len(want)
    assert all(r["period"] == r["occurrence_date"].strftime("%Y-%m") for r in rows)
    partition_filters = plan_text(got).split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2024-10" in partition_filters and "<= 2024-12" in partition_filters


def test_period_read_odd_ranges(spark):
    folder = tables_dir(FOLDER)
    t = dt.datetime(2025, 3, 15, 12, 0)
    assert incidents.incidents_in_period(spark, folder, t, t).count() == 0
    assert incidents.incidents_in_period(spark, folder, t, t - dt.timedelta(days=1)).count() == 0
    curated = incidents.curated_rows(spark, folder).collect()
    start, end = dt.datetime(2024, 12, 31, 23, 0), dt.datetime(2025, 2, 1, 0, 0, 0, 1)
    want = {r["id"] for r in curated if r["occurrence_date"] is not None and start <= r["occurrence_date"] < end}
    assert {r["id"] for r in incidents.incidents_in_period(spark, folder, start, end).collect()} == want


def test_box_read_equals_filter_and_pushes_down(spark):
    folder = tables_dir(FOLDER)
    curated = incidents.curated_rows(spark, folder).collect()
    box = dict(lat_min=41.85, lat_max=41.95, lon_min=-87.70, lon_max=-87.60)
    got = incidents.incidents_in_box(spark, folder, **box)
    lo_lat, hi_lat = Decimal("41.85"), Decimal("41.95")
    lo_lon, hi_lon = Decimal("-87.70"), Decimal("-87.60")
    want = {r["id"] for r in curated
            if lo_lat <= r["latitude"] <= hi_lat and lo_lon <= r["longitude"] <= hi_lon}
    assert {r["id"] for r in got.collect()} == want
    plan = plan_text(got)
    assert "PushedFilters" in plan and "latitude" in plan.split("PushedFilters")[1]


def test_box_edges_are_inclusive_and_inverted_box_is_empty(spark):
    folder = tables_dir(FOLDER)
    one = incidents.curated_rows(spark, folder).orderBy("id").first()
    lat, lon = one["latitude"], one["longitude"]
    hit = incidents.incidents_in_box(spark, folder, lat, lat, lon, lon).collect()
    assert one["id"] in {r["id"] for r in hit}
    assert incidents.incidents_in_box(spark, folder, lat, lat - Decimal("0.1"), lon, lon).count() == 0


def test_raw_load_keeps_every_row_and_counts_repeats(spark):
    folder = tables_dir("odd")
    snap = incidents.snapshot(spark, folder)
    raw = incidents.raw_incident_load(spark, folder)
    assert raw.count() == snap.count()
    assert dict(raw.dtypes)["date"] == "timestamp_ntz"
    n_dup = snap.count() - snap.select("id").distinct().count()
    assert incidents.raw_duplicates(spark, folder) == n_dup


def test_jobs_that_store_one_layout_at_once_do_not_disturb_each_other(spark):
    folder = tables_dir(FOLDER)
    want = incidents.curated_rows(spark, folder).count()
    with ThreadPoolExecutor(3) as pool:
        stored = list(pool.map(lambda _: incidents.incidents_geo_cells(spark, folder, "0.05"), range(3)))
    assert [rows.count() for rows in stored] == [want] * 3
    assert incidents.incidents_geo_cells(spark, folder, "0.05").inputFiles() in [rows.inputFiles() for rows in stored]
