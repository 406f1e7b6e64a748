"""Ranks do not depend on how many buckets the rows are dealt to, and the buckets follow the row count."""

from pyspark.sql import functions as F

from ledgerlens.operators import ranking


def test_ranks_are_the_same_for_any_number_of_buckets(spark, monkeypatch):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("g"), ranking.hash_unit(5, "id").alias("u")).cache()
    expected = {}
    for g in range(3):
        ordered = sorted((r.u, r.id) for r in rows.where(F.col("g") == g).collect())
        expected |= {i: n for n, (_, i) in enumerate(ordered)}
    monkeypatch.setattr(ranking, "DEFAULT_BUCKETS", 2)
    for size in (1, 1_000_000):
        monkeypatch.setattr(ranking, "BUCKET_ROWS", size)
        assert {r.id: r["rank"] for r in ranking.uniform_rank(rows, "u", ["id"], ["g"]).collect()} == expected
