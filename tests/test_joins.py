"""Joins that spread null keys: the same rows as a plain SQL join, with the null rows spread out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from billing_audit.operators.joins import join_spreading_nulls

ROWS = "source_file string, row_index bigint, k bigint, v string"


def _rows(spark):
    rows = [("a.csv", i, None if i % 3 == 0 else i % 7, f"v{i}") for i in range(60)]
    rows += [("a.csv", 5, 5, "copy"), ("a.csv", 5, 5, "copy")]  # repeated rows
    return spark.createDataFrame(rows, ROWS)


def _keys(spark, rows):
    # A right key equal to the spread hash of a null-key row must still not match it.
    collide = rows.where(F.col("k").isNull()).select(F.xxhash64("source_file", "row_index")).first()[0]
    return spark.createDataFrame([(1, "one"), (2, "two"), (2, "two again"), (None, "null"), (collide, "hash")], "key bigint, name string")


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_matches_a_plain_join(spark, how):
    rows = _rows(spark)
    keys = _keys(spark, rows)
    got = join_spreading_nulls(rows, keys, "k", "key", how, ("source_file", "row_index"))
    rows.createOrReplaceTempView("spread_rows")
    keys.createOrReplaceTempView("spread_keys")
    kind = "LEFT JOIN" if how == "left" else "LEFT ANTI JOIN"
    want = spark.sql(f"SELECT * FROM spread_rows r {kind} spread_keys s ON r.k = s.key")
    assert sorted(got.columns) == sorted(want.columns)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("k").isNull()).count() == 20


def test_null_keys_spread_over_partitions(spark):
    rows = spark.range(4000).select(
        F.lit("b.csv").alias("source_file"), F.col("id").alias("row_index"), F.lit(None).cast("bigint").alias("k")
    )
    keys = spark.range(3000).select(F.col("id").alias("key"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_spreading_nulls(rows, keys, "k", "key", "left_anti", ("source_file", "row_index"))
        per_part = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r[1] for r in per_part) == 4000
    assert max(r[1] for r in per_part) < 4000 / 2


def test_rejects_other_join_types(spark):
    rows = _rows(spark)
    with pytest.raises(ValueError):
        join_spreading_nulls(rows, _keys(spark, rows), "k", "key", "inner", ("row_index",))
