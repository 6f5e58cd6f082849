"""Reference SQL (DuckDB dialect) for the incident jobs, used to check them.

Each constant states, in plain SQL over the input tables registered as views
(``incident_snapshot``, ``feed_pages``), what one job returns.  The tests run
the Spark job and this SQL on the same tables and compare the rows.
"""

# Coordinate text read as an exact decimal; NULL when missing or malformed.
_COORD = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim({c}) AS DECIMAL(38, 18)) END"""
_NUMERIC = r"""coalesce(regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)"""

COORDINATE_STATUS_SQL = f"""
SELECT *,
    CASE WHEN NOT ({_NUMERIC.format(c='latitude')} AND {_NUMERIC.format(c='longitude')})
             THEN 'missing_coordinates'
         WHEN coalesce(({_COORD.format(c='latitude')}) BETWEEN -90 AND 90
                       AND ({_COORD.format(c='longitude')}) BETWEEN -180 AND 180, false)
             THEN 'ok'
         ELSE 'out_of_bounds' END AS coord_status,
    {_COORD.format(c='latitude')} AS lat_v,
    {_COORD.format(c='longitude')} AS lon_v
FROM incident_snapshot
"""

NORMALIZED_DISTRICT_SQL = r"""CASE WHEN trim({c}) IS NULL OR trim({c}) IN ('', 'nan') THEN NULL
     WHEN regexp_full_match(trim({c}), '[0-9]+')
         THEN CASE WHEN ltrim(trim({c}), '0') = '' THEN '0' ELSE ltrim(trim({c}), '0') END
     ELSE trim({c}) END"""

CURATED_INCIDENTS_SQL = f"""
WITH status AS ({COORDINATE_STATUS_SQL}),
kept AS (
    SELECT * FROM status WHERE coord_status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_offset) = 1
),
rounded AS (
    SELECT *, CAST(round_even(lat_v, 6) AS DECIMAL(9, 6)) AS lat6,
              CAST(round_even(lon_v, 6) AS DECIMAL(9, 6)) AS lon6
    FROM kept
)
SELECT id, case_number,
    CAST(replace(date, 'T', ' ') AS TIMESTAMP) AS occurrence_date,
    primary_type,
    {NORMALIZED_DISTRICT_SQL.format(c='district')} AS district,
    lat6 AS latitude,
    lon6 AS longitude,
    struct_pack(lat := CAST(lat6 AS DOUBLE), lon := CAST(lon6 AS DOUBLE), srid := 4326) AS location,
    'POINT(' || CAST(lat6 AS VARCHAR) || ' ' || CAST(lon6 AS VARCHAR) || ')' AS location_wkt,
    block, updated_on
FROM rounded
"""

CURATED_INCIDENT_LOAD_SQL = f"""
SELECT id, case_number, occurrence_date, primary_type, district, latitude, longitude, location, location_wkt
FROM ({CURATED_INCIDENTS_SQL})
"""

CURATED_REJECTS_SQL = f"""
WITH status AS ({COORDINATE_STATUS_SQL}),
ranked AS (
    SELECT *, min(CASE WHEN coord_status = 'ok' THEN feed_offset END) OVER (PARTITION BY id) AS kept_offset
    FROM status
)
SELECT feed_offset, id, latitude, longitude,
       CASE WHEN coord_status <> 'ok' THEN coord_status ELSE 'duplicate_id' END AS reason
FROM ranked
WHERE coord_status <> 'ok' OR feed_offset <> kept_offset
"""


DAILY_CATEGORY_COUNTS_SQL = f"""
SELECT CAST(occurrence_date AS DATE) AS crime_date, upper(primary_type) AS category, district,
       CAST(count(*) AS BIGINT) AS n_incidents
FROM ({CURATED_INCIDENTS_SQL})
GROUP BY ALL
"""

LATEST_DATE_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT upper(primary_type) AS category, CAST(occurrence_date AS DATE) AS day
           FROM ({CURATED_INCIDENTS_SQL})),
a AS (SELECT category, max(day) AS latest_day, CAST(count(*) AS BIGINT) AS n_incidents FROM c GROUP BY category)
SELECT a.category, latest_day, n_incidents,
       CAST((SELECT count(*) FROM c WHERE c.category = a.category AND c.day >= a.latest_day - 36) AS BIGINT) AS n_recent
FROM a
"""

INCIDENT_DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
       CAST(count(*) - count(DISTINCT id) AS BIGINT) AS n_duplicates,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (feed_offset) FROM incident_snapshot))
            AS BIGINT) AS n_exact_repeats
FROM incident_snapshot
"""

DUPLICATE_ID_REPORT_SQL = f"""
WITH status AS ({COORDINATE_STATUS_SQL}),
versions AS (SELECT id, count(*) AS v FROM (SELECT DISTINCT * EXCLUDE (feed_offset) FROM incident_snapshot)
             GROUP BY id)
SELECT s.id, CAST(count(*) AS BIGINT) AS n_rows, CAST(any_value(v.v) AS BIGINT) AS n_versions,
       min(feed_offset) AS first_offset,
       min(CASE WHEN coord_status = 'ok' THEN feed_offset END) AS kept_offset
FROM status s JOIN versions v USING (id)
GROUP BY s.id
HAVING count(*) >= 2
"""

_MISSING = "({c} IS NULL OR {c} IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', " \
           "'NULL', 'null', 'None', '<NA>', '#N/A'))"

COORDINATE_MISSING_PROFILE_SQL = f"""
SELECT column_name, n_rows, n_missing,
       CASE WHEN n_rows > 0 THEN 100.0 * n_missing / n_rows END AS pct_missing
FROM (
    SELECT 'latitude' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE {_MISSING.format(c='latitude')}) AS BIGINT) AS n_missing
    FROM incident_snapshot
    UNION ALL
    SELECT 'longitude', CAST(count(*) AS BIGINT),
           CAST(count(*) FILTER (WHERE {_MISSING.format(c='longitude')}) AS BIGINT)
    FROM incident_snapshot
)
"""

MISSING_COORDINATES_BY_DISTRICT_SQL = f"""
WITH s AS ({COORDINATE_STATUS_SQL})
SELECT {NORMALIZED_DISTRICT_SQL.format(c='district')} AS district,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {_MISSING.format(c='latitude')} OR {_MISSING.format(c='longitude')}) AS BIGINT)
           AS n_missing,
       CAST(count(*) FILTER (WHERE coord_status <> 'ok') AS BIGINT) AS n_unusable,
       100.0 * count(*) FILTER (WHERE {_MISSING.format(c='latitude')} OR {_MISSING.format(c='longitude')})
           / count(*) AS pct_missing,
       100.0 * count(*) FILTER (WHERE coord_status <> 'ok') / count(*) AS pct_unusable
FROM s
GROUP BY 1
"""

ORIGINAL_VS_TREATED_SHARES_SQL = f"""
WITH raw AS (SELECT {NORMALIZED_DISTRICT_SQL.format(c='district')} AS district, count(*) AS n
             FROM incident_snapshot GROUP BY 1),
cur AS (SELECT district, count(*) AS n FROM ({CURATED_INCIDENTS_SQL}) GROUP BY 1),
j AS (
    SELECT coalesce(raw.district, cur.district) AS district,
           CAST(coalesce(raw.n, 0) AS BIGINT) AS raw_rows, CAST(coalesce(cur.n, 0) AS BIGINT) AS curated_rows
    FROM raw FULL OUTER JOIN cur ON raw.district IS NOT DISTINCT FROM cur.district
)
SELECT district, raw_rows, curated_rows,
       raw_rows / sum(raw_rows) OVER () AS raw_share,
       curated_rows / sum(curated_rows) OVER () AS curated_share,
       curated_rows / sum(curated_rows) OVER () - raw_rows / sum(raw_rows) OVER () AS share_diff
FROM j
"""

GRID_CELL_COUNTS_SQL = f"""
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       CAST(count(*) AS BIGINT) AS n_incidents,
       CAST(count(*) FILTER (WHERE upper(primary_type) = 'THEFT') AS BIGINT) AS n_theft,
       CAST(count(DISTINCT district) AS BIGINT) AS n_districts
FROM ({CURATED_INCIDENTS_SQL})
GROUP BY 1, 2
"""

OUTSIDE_AREA_POINTS_SQL = f"""
SELECT id, district, latitude, longitude
FROM ({CURATED_INCIDENTS_SQL})
WHERE NOT (latitude BETWEEN 41.64 AND 42.03 AND longitude BETWEEN -87.94 AND -87.52)
"""

BLOCK_COORDINATE_BACKFILL_SQL = f"""
WITH status AS ({COORDINATE_STATUS_SQL}),
targets AS (
    SELECT id, arg_min(block, feed_offset) AS block
    FROM status GROUP BY id
    HAVING count(*) FILTER (WHERE coord_status = 'ok') = 0
),
donors AS (
    SELECT block, count(*) AS n_donors, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM ({CURATED_INCIDENTS_SQL}) GROUP BY block
)
SELECT t.id, t.block, CAST(coalesce(d.n_donors, 0) AS BIGINT) AS n_donors,
       CAST(d.latitude AS DOUBLE) AS latitude, CAST(d.longitude AS DOUBLE) AS longitude
FROM targets t LEFT JOIN donors d ON t.block = d.block
"""

FEED_CRAWL_AUDIT_SQL = """
WITH r AS (
    SELECT crawl_id, CAST(count(*) AS BIGINT) AS n_requests,
           CAST(count(*) FILTER (WHERE status = 429) AS BIGINT) AS n_throttled,
           CAST(count(*) FILTER (WHERE status NOT IN (200, 429)) AS BIGINT) AS n_failed,
           count(*) FILTER (WHERE status = 200) AS n_ok
    FROM feed_pages GROUP BY crawl_id
),
p AS (
    SELECT crawl_id, request_offset, max(json_array_length(body)) AS n
    FROM feed_pages WHERE status = 200 GROUP BY crawl_id, request_offset
),
nz AS (
    SELECT *, lag(request_offset + n) OVER (PARTITION BY crawl_id ORDER BY request_offset) AS prev_end,
              row_number() OVER (PARTITION BY crawl_id ORDER BY request_offset) AS k
    FROM p WHERE n > 0
),
t AS (
    SELECT crawl_id, bool_and(CASE WHEN k = 1 THEN request_offset = 0 ELSE request_offset = prev_end END) AS tiled
    FROM nz GROUP BY crawl_id
),
ps AS (
    SELECT crawl_id, count(*) AS n_pages, sum(n) AS n_records, arg_max(n = 0, request_offset) AS ended_empty
    FROM p GROUP BY crawl_id
)
SELECT r.crawl_id, n_requests, n_throttled, n_failed,
       CAST(coalesce(n_pages, 0) AS BIGINT) AS n_pages,
       CAST(n_ok - coalesce(n_pages, 0) AS BIGINT) AS n_refetched,
       CAST(coalesce(n_records, 0) AS BIGINT) AS n_records,
       coalesce(tiled, false) AS tiled, coalesce(ended_empty, false) AS ended_empty
FROM r LEFT JOIN ps USING (crawl_id) LEFT JOIN t USING (crawl_id)
"""

ARREST_SHARE_BY_DISTRICT_SQL = f"""
WITH status AS ({COORDINATE_STATUS_SQL}),
kept AS (
    SELECT * FROM status WHERE coord_status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_offset) = 1
)
SELECT {NORMALIZED_DISTRICT_SQL.format(c='district')} AS district, upper(primary_type) AS category,
       count(*) AS n_incidents,
       count(*) FILTER (WHERE lower(trim(arrest)) = 'true') AS n_arrests,
       count(*) FILTER (WHERE lower(trim(arrest)) = 'true') / count(*) AS arrest_share
FROM kept
GROUP BY ALL
"""

DISTRICT_WEEKLY_TREND_SQL = f"""
WITH weekly AS (
    SELECT district, upper(primary_type) AS category,
           CAST(date_trunc('week', occurrence_date) AS DATE) AS week_start, count(*) AS n
    FROM ({CURATED_INCIDENTS_SQL})
    WHERE occurrence_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.district, w.category, w.week_start, w.n AS n_incidents,
       coalesce(p.n, 0) AS n_prev_week, w.n - coalesce(p.n, 0) AS change
FROM weekly w
LEFT JOIN weekly p
  ON p.district IS NOT DISTINCT FROM w.district AND p.category = w.category
 AND p.week_start + 7 = w.week_start
"""
