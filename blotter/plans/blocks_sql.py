"""Reference SQL (DuckDB dialect) for the single-operator jobs of :mod:`blotter.plans.blocks`.

Each constant states over the input tables what one job returns; the tests
run the job and the SQL on the same tables and compare the rows.
"""

from blotter.plans.incidents_sql import CURATED_INCIDENTS_SQL

SELECT_RENAME_SQL = """
SELECT id, case_number, date AS occurrence_date, primary_type, district, latitude, longitude
FROM incident_snapshot
"""

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM incident_snapshot"

DUPLICATE_COUNT_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates
FROM (SELECT id, count(*) AS n FROM incident_snapshot GROUP BY id)
"""

DEDUPE_KEEP_FIRST_SQL = """
SELECT id, feed_offset, * EXCLUDE (id, feed_offset)
FROM incident_snapshot
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_offset) = 1
"""

_THEFT_SQL = f"""
SELECT * FROM ({CURATED_INCIDENTS_SQL}) WHERE lower(primary_type) = 'theft'
"""

DISTINCT_VALUES_SQL = f"SELECT DISTINCT district FROM ({CURATED_INCIDENTS_SQL})"

DAILY_COUNTS_SQL = f"""
SELECT CAST(occurrence_date AS DATE) AS crime_date, district, count(id) AS daily_count
FROM ({_THEFT_SQL})
GROUP BY ALL
"""

GROUP_TOTALS_SQL = f"""
SELECT district, CAST(sum(daily_count) AS BIGINT) AS total
FROM ({DAILY_COUNTS_SQL})
WHERE district IS NOT NULL
GROUP BY district
"""

LATEST_DATE_SQL = f"SELECT max(CAST(occurrence_date AS DATE)) AS latest_day FROM ({_THEFT_SQL})"

TABLE_QUERY_SQL = f"""
SELECT CAST(occurrence_date AS DATE) AS crime_date, district, count(*) AS n_thefts
FROM ({_THEFT_SQL})
GROUP BY ALL
"""
