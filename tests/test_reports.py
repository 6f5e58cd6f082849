"""Rolling reports and stored tables on rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.functions.incident import coordinate_status, parse_timestamp
from blotter.operators import ranking, timeseries
from blotter.plans import incidents
from blotter.sources.catalog import ValidationError, reload_table
from tests.conftest import tables_dir

SCHEMA = "id long, occurrence_date timestamp_ntz, primary_type string, district string"


def thefts(spark, *days):
    rows = [(i, dt.datetime(2025, *day, 12), kind, district) for i, (day, district, kind) in enumerate(days)]
    return spark.createDataFrame(rows, SCHEMA)


def report(df):
    return [(r.district, r.crime_date.isoformat()[5:], r.daily_count, r.rolling_avg_7d) for r in df.collect()]


def test_sparse_days_and_a_null_district(spark):
    rows = thefts(spark, ((3, 10), "1", "THEFT"), ((3, 10), "1", "theft"), ((3, 8), "1", "THEFT"),
                  *[((3, 8), "2", "THEFT")] * 3, ((3, 10), None, "THEFT"), ((3, 12), "1", "ASSAULT"),
                  ((2, 3), "2", "THEFT"), ((2, 1), "9", "THEFT"))
    # 3 February is in the look-back of 36 days but not in the last 30; 1 February is in neither.
    assert report(timeseries.rolling_report(rows)) == [
        (None, "03-10", 0, 0.0), (None, "03-08", 0, 0.0),
        ("1", "03-10", 2, 1.0), ("1", "03-08", 1, 0.5),
        ("2", "03-10", 0, 1.33), ("2", "03-08", 3, 2.0)]


def test_no_thefts_give_no_rows(spark):
    assert report(timeseries.rolling_report(thefts(spark, ((3, 12), "1", "ASSAULT")))) == []


def test_equal_totals_rank_by_district(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3)], "district string, total long")
    top = ranking.top_k_groups(rows, "district", "total", 2).collect()
    assert [(r.district, r.rank) for r in sorted(top, key=lambda r: r.rank)] == [("c", 1), ("a", 2)]


@pytest.mark.parametrize("lat, status", [
    ("90", "ok"), ("90.0000000000000000001", "out_of_bounds"), ("89.9999999999999999999", "ok"),
    ("-90.0000000000000000001", "out_of_bounds"), ("9.00000000000000000001e1", "out_of_bounds"), ("12\n", "ok"),
    ("1e2", "out_of_bounds"), ("x", "missing_coordinates")])
def test_bounds_hold_for_all_digits(spark, lat, status):
    row = spark.createDataFrame([(lat, "0")], "lat string, lon string")
    assert row.select(coordinate_status("lat", "lon")).first()[0] == status


def test_a_line_break_spoils_a_date(spark):
    row = spark.createDataFrame([("2025-01-02T03:04:05.000\n",)], "t string")
    assert row.select(parse_timestamp("t", errors="coerce")).first()[0] is None
    with pytest.raises(Exception, match="unparseable timestamp"):
        row.select(parse_timestamp("t")).collect()


def test_a_failed_load_keeps_the_table(spark, tmp_path):
    good = spark.createDataFrame([(1, "a")], "id long, name string")
    first = reload_table(good, "kept", str(tmp_path), "id")
    with pytest.raises(ValidationError, match="id repeats"):
        reload_table(good.union(good), "kept", str(tmp_path), "id")
    assert spark.table("kept").collect() == first.collect() == good.collect()
    reload_table(spark.createDataFrame([(2, "b")], "id long, name string"), "kept", str(tmp_path), "id")
    assert spark.table("kept").first().id == 2 and first.first().id == 1


def test_earlier_results_stay_readable(spark):
    folder = tables_dir("sf0.001")
    box, period = incidents.incidents_in_box(spark, folder), incidents.incidents_in_period(spark, folder)
    incidents.incidents_in_box(spark, folder, lat_min=0)
    incidents.incidents_in_period(spark, folder, dt.datetime(2024, 1, 1))
    assert box.count() >= 0 and period.count() >= 0
