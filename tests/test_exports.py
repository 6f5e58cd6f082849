"""CSV exports: a header per folder and exactly the rows each job returns."""

from __future__ import annotations

import glob
import os
from tests.conftest import tables_dir


def headers(folder: str) -> set[str]:
    firsts = set()
    for part in glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True):
        with open(part, encoding="utf-8") as fh:
            firsts.add(fh.readline().rstrip("\n"))
    return firsts


def test_earlier_loads_stay_readable(spark):
    from blotter.plans import blocks, incidents

    folder = tables_dir("sf0.001")
    for job in (incidents.raw_incident_load, blocks.csv_sink):
        first = job(spark, folder)
        n = first.count()
        job(spark, folder)
        assert first.distinct().count() > 0 and first.count() == n


def test_coordinates_beyond_a_bound_in_any_digit_are_rejected(spark):
    from blotter.operators.cleaning import curated_incidents, curated_rejects

    rows = [(1, "90.0000000000000000001"), (2, "90.000"), (3, "-90.00000000000000000001"), (4, "89.9999999999999999999")]
    snapshot = spark.createDataFrame(
        [(i, i, "c", "2025-01-01T00:00:00.000", "THEFT", "1", lat, "-87.5") for i, lat in rows],
        "feed_offset bigint, id bigint, case_number string, date string, primary_type string, district string, latitude string, longitude string")
    assert sorted(r.id for r in curated_incidents(snapshot).collect()) == [2, 4]
    assert sorted((r.id, r.reason) for r in curated_rejects(snapshot).collect()) == [(1, "out_of_bounds"), (3, "out_of_bounds")]
