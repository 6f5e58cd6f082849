"""Recorded responses of a paged JSON feed: replay, audit, profile, merge.

A crawl asks for ``limit`` records from ``offset``, ordered by id, until a
page comes back empty.  Throttled (429) and failed (500) requests are
followed by a request for the same offset; some pages are fetched twice;
short pages advance the next offset by the records received.  Replay keeps
one response per ``(crawl_id, request_offset)`` with status 200 and gives
each record ``seq = request_offset + position in the page``.

Response bodies are large JSON arrays.  Page choice and stop offsets are
computed from narrow columns only (body length, not body text), so the only
wide rows that move are the chosen pages themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from blotter.functions.incident import coordinate_status, normalize_district, parse_timestamp
from blotter.operators.cleaning import curated_projection

# Keys of a feed record, in the order the snapshot file writes them.
RECORD_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

# Every value is read as text: a boolean becomes "true"/"false" and a nested
# object (location) becomes its JSON text.
RECORD_SCHEMA = ArrayType(StructType([StructField(c, StringType()) for c in RECORD_COLUMNS]))

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def distinct_pages(pages: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """One status-200 response per ``(crawl_id, request_offset)``, with its record count.

    Columns: ``crawl_id, request_offset, n_records, body``.  With ``stops``, pages at
    or beyond their crawl's stop are left out.  The choice (the earliest such
    request) is made on narrow columns; bodies meet a single join, on the
    request's own id.
    """
    ok = pages.where(F.col("status") == 200)
    chosen = ok.groupBy("crawl_id", "request_offset").agg(F.min("request_id").alias("request_id"))
    if stops is not None:
        chosen = chosen.join(stops, "crawl_id", "left").where(
            F.col("stop_offset").isNull() | (F.col("request_offset") < F.col("stop_offset")))
    kept = ok.join(chosen.select("request_id"), "request_id", "left_semi")
    return kept.select("crawl_id", "request_offset", F.json_array_length("body").alias("n_records"), "body")


def crawl_stops(pages: DataFrame) -> DataFrame:
    """Per crawl, the offset of its first empty status-200 page (crawls without one are absent)."""
    empty = pages.where((F.col("status") == 200) & (F.json_array_length("body") == 0))
    return empty.groupBy("crawl_id").agg(F.min("request_offset").alias("stop_offset"))


def replay_pages(pages: DataFrame) -> DataFrame:
    """The pages that count: distinct 200 responses before each crawl's first empty page."""
    return distinct_pages(pages, crawl_stops(pages))


def records_to_table(pages: DataFrame, json_col: str = "body", schema=RECORD_SCHEMA,
                     offset_col: str = "request_offset", keep: tuple[str, ...] = ("crawl_id",)) -> DataFrame:
    """One row per record of each page's JSON array; an absent key is NULL.

    ``seq`` is the page offset plus the record's position in the array.
    """
    exploded = pages.select(*keep, offset_col, F.posexplode(F.from_json(json_col, schema)).alias("pos", "r"))
    return exploded.select(
        *keep,
        (F.col(offset_col) + F.col("pos")).cast("bigint").alias("seq"),
        "r.*",
    )


def feed_records(pages: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Replayed records of every crawl: ``crawl_id, seq`` and one text column per key."""
    records = records_to_table(replay_pages(pages))
    if max_rows is not None:
        records = records.where(F.col("seq") < max_rows)
    return records


def crawl_audit(pages: DataFrame) -> DataFrame:
    """Per crawl: requests, throttles, failures, distinct pages, refetches, records, tiling.

    Tiling is checked without ordering a crawl's pages in one task.  The
    non-empty pages tile ``[0, end)`` exactly when the smallest offset is 0,
    the record counts sum to the largest page end, and exactly one page (the
    last) ends where no other page starts; each of these is an aggregate or
    an equi-join on ``(crawl_id, offset)``, so a huge crawl spreads over
    many tasks.
    """
    requests = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == 429).alias("n_throttled"),
        F.count_if(~F.col("status").isin(200, 429)).alias("n_failed"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
    )
    ok = pages.where(F.col("status") == 200).select(
        "crawl_id", "request_offset", F.json_array_length("body").alias("n")
    )
    per_page = ok.groupBy("crawl_id", "request_offset").agg(F.max("n").alias("n"))
    page_stats = per_page.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"),
        F.max_by(F.col("n") == 0, F.col("request_offset")).alias("ended_empty"),
    )
    full = per_page.where(F.col("n") > 0).select(
        "crawl_id", "request_offset", "n", (F.col("request_offset") + F.col("n")).alias("page_end")
    )
    span = full.groupBy("crawl_id").agg(
        F.min("request_offset").alias("first_offset"),
        F.sum("n").alias("covered"),
        F.max("page_end").alias("span_end"),
    )
    starts = full.select("crawl_id", F.col("request_offset").alias("page_end"))
    dangling = (
        full.select("crawl_id", "page_end")
        .join(starts, ["crawl_id", "page_end"], "left_anti")
        .groupBy("crawl_id")
        .agg(F.count(F.lit(1)).alias("n_dangling"))
    )
    tiled = span.join(dangling, "crawl_id", "left").select(
        "crawl_id",
        ((F.col("first_offset") == 0) & (F.col("covered") == F.col("span_end"))
         & (F.coalesce(F.col("n_dangling"), F.lit(0)) == 1)).alias("tiled"),
    )
    out = requests.join(page_stats, "crawl_id", "left").join(tiled, "crawl_id", "left")
    return out.select(
        "crawl_id",
        F.col("n_requests").cast("bigint"),
        F.col("n_throttled").cast("bigint"),
        F.col("n_failed").cast("bigint"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint").alias("n_pages"),
        (F.col("n_ok") - F.coalesce(F.col("n_pages"), F.lit(0))).cast("bigint").alias("n_refetched"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.col("tiled"), F.lit(False)).alias("tiled"),
        F.coalesce(F.col("ended_empty"), F.lit(False)).alias("ended_empty"),
    )


def key_profile(pages: DataFrame) -> DataFrame:
    """Per record key: how many records (and crawls) carry it, whatever its value."""
    kept = replay_pages(pages)
    records = kept.select("crawl_id", F.explode(F.from_json("body", "array<string>")).alias("rec"))
    n_records = records.count()
    keys = records.select("crawl_id", F.explode(F.array_distinct(F.json_object_keys("rec"))).alias("key_name"))
    per_key = keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_distinct("crawl_id").alias("n_crawls"),
    )
    return per_key.select(
        "key_name",
        F.lit(n_records).cast("bigint").alias("n_records"),
        F.col("n_present").cast("bigint"),
        (F.col("n_present") * 100.0 / F.lit(n_records)).alias("pct_present"),
        F.col("n_crawls").cast("bigint"),
    )


def record_reason(id_col: str = "id") -> Column:
    """First reason a feed record cannot become a version (NULL when it can)."""
    good_id = F.coalesce(F.col(id_col).rlike(INTEGER_TEXT), F.lit(False)) & F.col(id_col).try_cast("bigint").isNotNull()
    good_dates = (parse_timestamp("date", errors="coerce").isNotNull()
                  & parse_timestamp("updated_on", errors="coerce").isNotNull())
    status = coordinate_status("latitude", "longitude")
    return (
        F.when(~good_id, F.lit("bad_id"))
        .when(~good_dates, F.lit("bad_date"))
        .when(status != "ok", status)
    )


def record_rejects(records: DataFrame) -> DataFrame:
    """``crawl_id, seq, id, reason`` of records an upsert must ignore."""
    return records.select("crawl_id", "seq", "id", record_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


VERSION_ORDER = ["updated_on", "from_feed", "crawl_id", "seq"]


def feed_versions(records: DataFrame) -> DataFrame:
    """Valid feed records as curated rows plus ``updated_on`` and their order keys."""
    valid = records.where(record_reason().isNull()).withColumn("id", F.col("id").cast("bigint"))
    return valid.select(
        *curated_projection(),
        parse_timestamp("updated_on", errors="coerce").alias("updated_on"),
        F.lit(1).alias("from_feed"),
        F.col("crawl_id").cast("bigint").alias("crawl_id"),
        F.col("seq").cast("bigint").alias("seq"),
    )


def snapshot_versions(curated_with_updated: DataFrame) -> DataFrame:
    """Curated rows (carrying their snapshot ``updated_on`` text) as versions."""
    return curated_with_updated.select(
        *[c for c in curated_with_updated.columns if c != "updated_on"],
        parse_timestamp("updated_on", errors="coerce").alias("updated_on"),
        F.lit(0).alias("from_feed"),
        F.lit(None).cast("bigint").alias("crawl_id"),
        F.lit(None).cast("bigint").alias("seq"),
    )


def latest_versions(versions: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the version with the latest ``updated_on``; ties prefer a feed record,
    then the larger ``crawl_id``, then the larger ``seq``.

    A grouped ``max`` over a struct led by the order keys: partial maxima
    combine before the shuffle, so a key with many versions never gathers
    all of them in one task.
    """
    payload = [c for c in versions.columns if c != key and c not in VERSION_ORDER]
    best = versions.groupBy(key).agg(F.max(F.struct(*VERSION_ORDER, *payload)).alias("v"))
    return best.select(key, *[f"v.{c}" for c in payload], "v.updated_on")


STATE_COLUMNS = ["case_number", "occurrence_date", "primary_type", "district", "latitude", "longitude"]


def mark_latest(versions: DataFrame, stops: DataFrame) -> DataFrame:
    """Each version once, with ``latest``: whether it is its id's current one.

    Records at or past their crawl's stop (``crawl_id, stop_offset``) stay, but never count: a
    page can arrive before the empty page that ends its crawl.
    """
    order = F.struct(*VERSION_ORDER)
    counts = F.col("stop_offset").isNull() | (F.col("seq") < F.col("stop_offset"))
    rows = (versions.dropDuplicates(["id", *VERSION_ORDER]).join(stops, "crawl_id", "left")
            .withColumn("place", F.when(counts, order)).drop("stop_offset"))
    best = rows.groupBy("id").agg(F.max("place").alias("best"))
    return rows.join(best, "id").withColumn(
        "latest", F.col("place").isNotNull() & F.col("place").eqNullSafe(F.col("best"))).select(*versions.columns, "latest")


def mark_changes(versions: DataFrame) -> DataFrame:
    """One version per id and ``updated_on``, the last in version order, with ``changed`` and ``valid_to``.

    ``changed`` is false where no state column differs from the id's version before; ``valid_to`` is
    the time of its next change, null without one.  Versions meet per id only after a grouped maximum.
    """
    one = (versions.groupBy("id", "updated_on")
           .agg(F.max(F.struct(*VERSION_ORDER[1:], *STATE_COLUMNS)).alias("v")).select("id", "updated_on", "v.*"))
    state = F.struct(*STATE_COLUMNS)
    in_time = Window.partitionBy("id").orderBy("updated_on")
    back = Window.partitionBy("id").orderBy(F.desc("updated_on")).rowsBetween(Window.unboundedPreceding, -1)
    return (one.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_time)))
            .withColumn("valid_to", F.min(F.when(F.col("changed"), F.col("updated_on"))).over(back)))


def states(marked: DataFrame) -> DataFrame:
    """The changes among versions marked by :func:`mark_changes`, as periods."""
    return marked.where("changed").select("id", *STATE_COLUMNS, F.col("updated_on").alias("valid_from"), "valid_to")


def version_history(versions: DataFrame) -> DataFrame:
    """Each id's states in time: ``id``, the state columns, ``valid_from`` and ``valid_to`` (null: still valid)."""
    return states(mark_changes(versions))


def revisions(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Per id that the feed revised: version counts, update span, and what changed."""
    feed = records.where(F.coalesce(F.col("id").rlike(INTEGER_TEXT), F.lit(False))).select(
        F.col("id").try_cast("bigint").alias("id"),
        "updated_on", "district", "primary_type", F.lit(1).alias("from_feed"),
    ).where(F.col("id").isNotNull())
    # No join picks the revised ids: all versions are aggregated per id (combined
    # on the map side) and ids without a feed record are dropped afterwards.
    snap = snapshot.select("id", "updated_on", "district", "primary_type", F.lit(0).alias("from_feed"))
    versions = snap.unionByName(feed).select(
        "id", "from_feed",
        parse_timestamp("updated_on", errors="coerce").alias("updated_on"),
        normalize_district("district").alias("d"),
        F.upper("primary_type").alias("c"),
    )

    def changed(c: str) -> Column:
        some_null = F.count(F.lit(1)) > F.count(c)
        return (F.min(c) != F.max(c)) | (some_null & (F.count(c) > 0))

    per_id = versions.groupBy("id").agg(
        F.sum(1 - F.col("from_feed")).cast("bigint").alias("n_snapshot_rows"),
        F.sum("from_feed").cast("bigint").alias("n_feed_records"),
        F.min("updated_on").alias("first_updated_on"),
        F.max("updated_on").alias("last_updated_on"),
        F.coalesce(changed("d"), F.lit(False)).alias("district_changed"),
        F.coalesce(changed("c"), F.lit(False)).alias("category_changed"),
    )
    return per_id.where(F.col("n_feed_records") > 0)
