"""Keys with very many rows are dealt over several tasks, with the same results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from blotter.operators import search
from blotter.plans import incidents


def test_backfill_copies_a_blocks_means_only_for_its_many_targets(spark, tmp_path, monkeypatch):
    # Made-up incidents: seven without coordinates on block A, one on B, one without a block; C has no target.
    monkeypatch.setattr(incidents, "BUSY_BLOCK", 2)
    rows = [(i, "A", None) for i in range(7)] + [(7, "B", None), (8, None, None), (9, "A", "41.5"), (10, "A", "41.7"), (11, "C", "41.9")]
    spark.createDataFrame([(i, i, "c", "2025-01-01T00:00:00.000", "THEFT", "1", block, lat, "-87.5") for i, block, lat in rows],
                          "feed_offset bigint, id bigint, case_number string, date string, primary_type string, district string, "
                          "block string, latitude string, longitude string").write.parquet(f"{tmp_path}/incident_snapshot.parquet")
    found = incidents.block_coordinate_backfill(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.select("id", "block", "n_donors", F.round("latitude", 6)).collect()) == [
        *((i, "A", 2, 41.6) for i in range(7)), (7, "B", 0, None), (8, None, 0, None)]


def test_terms_are_counted_within_their_chunk(spark):
    texts = ["b a b, B c", "", "x", "é É e"]
    chunks = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.sort_array(search.terms_of(F.col("text"))).alias("terms"))
    counted = chunks.select("text", search._counted("terms").alias("counts"))
    assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()
    found = {r["text"]: {c["term"]: c["times"] for c in r["counts"]} for r in counted.collect()}
    assert found == {t: dict(Counter(t.lower().replace(",", "").split())) for t in texts}
