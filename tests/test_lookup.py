"""Tests for skewed joins and sparse (low match rate) joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from basinrank.operators import lookup
from basinrank.operators.lookup import join_sparse, join_skewed, prefilter_by_keys
from tests.support import assert_same_table


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame in which half the rows have key 0, and the row counts of its even keys."""
    df = spark.range(8000).select(
        "id", when(col("id") < 4000, 0).otherwise(col("id") % 500).alias("key")
    )
    return df, df.filter(col("key") % 2 == 0).groupBy("key").count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_regular_join(uneven, how, request):
    df, counts_df = uneven
    expected = df.join(counts_df, "key", how).toArrow()
    assert_same_table(join_skewed(df, counts_df, ["key"], "count", how), expected)
    request.getfixturevalue("large_data_plans")
    assert_same_table(join_skewed(df, counts_df, ["key"], "count", how), expected)


@pytest.mark.parametrize("weight", ["count", None])
def test_hot_key_is_distributed_across_partitions(uneven, large_data_plans, weight):
    joined_df = join_skewed(*uneven, ["key"], weight, "left").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = [
        row["count"]
        for row in joined_df.filter("key = 0").groupBy("task").count().collect()
    ]
    assert len(partition_counts) >= 5
    assert max(partition_counts) < 1500


@pytest.fixture
def sparse(spark):
    """Return rows with null keys, duplicate keys and the prefilter's column names, and a lookup for 10% of them."""
    key = when(col("id") % 97 > 0, col("id") % 15_000).cast("int").alias("key")
    df = spark.range(20_000).select(
        "id", key, lit("mine").alias("block"), lit(0).alias("word_0")
    )
    lookup_df = df.filter(col("id") % 10 == 0).select(
        col("key").cast("long"), array("id").alias("found")
    )
    return df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_matches_regular_join_for_any_broadcast_limit(
    sparse, how, monkeypatch
):
    df, lookup_df = sparse
    expected_df = df.join(lookup_df, "key", how)
    for broadcast_limit in (2**25, 10_000, 2000, 0):
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
        joined_df = join_sparse(df, lookup_df, ["key"], how)
        assert joined_df.dtypes == expected_df.dtypes
        assert sorted(map(repr, joined_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(
    sparse, monkeypatch, capsys
):
    df, lookup_df = sparse
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    filtered_df = prefilter_by_keys(df, lookup_df.select("key"), "key")
    matched_df = df.join(lookup_df, "key", "left_semi")
    assert matched_df.select("id").exceptAll(filtered_df.select("id")).isEmpty()
    assert filtered_df.filter(col("key").isNotNull()).count() < 1.1 * matched_df.count()
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
