"""Seeded sampling and shards against brute-force versions."""

import pytest
from pyspark.sql import functions as F

from mediascope.operators import filters as FL


@pytest.mark.parametrize("n", [0, 1, 37, 1000, 4999, 5000, 9000])
def test_sample_equals_brute_force_smallest_priorities(spark, n):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7).unionByName(spark.range(0, 50).withColumn("v", F.lit(1)))
    got = sorted(tuple(r) for r in FL.sample_rows(df, n, 42).collect())
    prio = df.withColumn("_p", FL._seeded_hash(df.columns, 42)).withColumn(
        "_t", F.xxhash64(F.lit(43), *[F.col(c) for c in df.columns]))
    expected = sorted(tuple(r)[:2] for r in prio.orderBy("_p", "_t", "id", "v").limit(n).collect())
    assert got == expected


def test_shards_cover_every_row_once_and_are_balanced(spark):
    df = spark.range(0, 1003).withColumn("v", F.col("id") % 5)
    rows = FL.assign_shards(df, 4, 42).collect()
    assert sorted(r["id"] for r in rows) == list(range(1003))
    sizes = [sum(1 for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
