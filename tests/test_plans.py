"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from basinrank.jobs import backtests, exposure, fundamentals, prices, profiles
from basinrank.operators import inference, lookup
from basinrank.plans import prices as price_plans
from basinrank.plans import tails
from tests.support import configured, connect_duckdb


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prices_use_predicate_pushdown_and_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(prices.load_prices(spark, sample_dir))
    assert "GreaterThanOrEqual(trade_date,2020-06-30)" in plan
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan


def test_forward_returns_shuffle_only_hot_symbols_twice(spark, sample_dir):
    [(hot_symbol,)] = (
        connect_duckdb(sample_dir)
        .sql("SELECT mode(vendor_symbol) FROM daily_prices")
        .fetchall()
    )
    by_symbol_plan, by_day_plan = get_executed_plan(
        prices.forward_returns(spark, sample_dir)
    ).split("Exchange hashpartitioning")[1:]
    assert re.search(rf"NOT \(vendor_symbol#\d+ = {hot_symbol}\)", by_symbol_plan)
    assert (
        re.search(rf"AND \(vendor_symbol#\d+ = {hot_symbol}\)", by_day_plan)
        and "partial_max_by" in by_day_plan
    )


def test_forward_returns_use_one_column_pruned_scan_and_two_disjoint_scans(
    spark, sample_dir, monkeypatch
):
    captured_plans, original_pin = [], price_plans.pin
    monkeypatch.setattr(
        price_plans,
        "pin",
        lambda df: captured_plans.append(get_executed_plan(df)) or original_pin(df),
    )
    assert (
        get_executed_plan(prices.forward_returns(spark, sample_dir)).count("FileScan")
        == 2
    )
    (activity_plan,) = captured_plans
    assert (
        activity_plan.count("FileScan") == 1
        and "ReadSchema: struct<vendor_symbol:string,trade_date:date>" in activity_plan
    )


def test_adjacent_residuals_are_paired_without_join(spark, monkeypatch):
    captured_plans = []
    original_collect = inference.collect_summary
    monkeypatch.setattr(
        inference,
        "collect_summary",
        lambda df, description: captured_plans.append(get_executed_plan(df))
        or original_collect(df, description),
    )
    alternating_df = spark.range(100).withColumn("e", col("id") % 2 * 2.0 - 1)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            inference.residual_tests(alternating_df, "e", ["id"]).first()[
                "durbin_watson"
            ]
            == 99 * 4 / 100
        )
    assert (
        len(captured_plans) == 1
        and "Join" not in captured_plans[0]
        and "SinglePartition" not in captured_plans[0]
    )


def test_history_tables_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(backtests.point_in_time_inputs(spark, sample_dir))
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*known_on", plan))
        == plan.count("partial_max(struct(")
        == 3
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_site_lookup_avoids_shuffle_and_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(exposure.site_stress(spark, sample_dir))
    assert "Exchange hashpartitioning" not in plan and "lat#" not in plan


def test_payloads_are_parsed_once_per_feed_in_jvm_and_never_shuffled(spark, sample_dir):
    for job, num_feeds in (
        (profiles.extract_profiles, 2),
        (fundamentals.extract_fundamentals, 1),
    ):
        plan = get_executed_plan(job(spark, sample_dir))
        parsed_types = re.findall(
            r"from_json\(StructField\(item,StructType\(StructField\(\w+,(\w+)", plan
        )
        # A value is re-parsed as a variant only when its type is ambiguous from its string form.
        assert parsed_types.count("StringType") == num_feeds and parsed_types.count(
            "VariantType"
        ) == plan.count("NOT RLIKE")
        assert "Python" not in plan and "payload#" not in plan.split("Generate")[0]


def test_prefilter_is_applied_only_when_no_shuffle_is_needed(spark, monkeypatch):
    df, keys_df = spark.range(1_000), spark.range(10)
    assert lookup.prefilter_by_keys(df, keys_df, "id").count() == 10
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 100)
    filtered_df = lookup.prefilter_by_keys(df, keys_df, "id")
    assert (
        "hashpartitioning" not in get_executed_plan(filtered_df)
        and 10 <= filtered_df.count() < 15
    )
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 50)
    assert lookup.prefilter_by_keys(df, keys_df, "id") is df


def test_lookup_is_broadcast_only_below_size_limit(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)

    def get_join_plan(width):
        names_df = spark.range(100).withColumn("name", repeat(lit("x"), width))
        return get_executed_plan(
            spark.range(1_000).join(lookup.broadcast_if_small(names_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(width=10)
    assert "Broadcast" not in get_join_plan(width=1_000)


def test_hot_key_is_split_when_aggregates_are_too_large_to_broadcast(
    spark, large_data_plans
):
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, low_skew_thresholds):
        with_counts_df = lookup.with_aggregates(df, {"n": count("*")}, by=["key"])
        result_pdf = (
            with_counts_df.withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
        )
    assert result_pdf["n"].value_counts().to_dict() == {1: 40_000, 20_000: 20_000}
    assert result_pdf["task"].value_counts().max() < 10_000


def test_incoming_prices_are_shuffled_once_for_tails_and_history(spark, sample_dir):
    incoming_df = (
        spark.read.parquet(f"{sample_dir}/daily_prices.parquet")
        .where("trade_date = '2024-06-18'")
        .limit(500)
    )
    extended_df = tails.extend_tails(
        spark.createDataFrame([], tails.TAILS_SCHEMA),
        incoming_df.checkpoint(),
        date(2025, 6, 30),
        252,
    )
    assert get_executed_plan(extended_df).count("Exchange") == 1
    assert extended_df.select(inline("arrived")).count() == incoming_df.count() > 0


def test_feed_quality_shuffles_only_hot_symbols_by_day(spark, monkeypatch):
    trade_date_expr = "date_add('2024-01-01', int(id % 5)) AS trade_date"
    columns = (
        "string(least(id, 50)) AS vendor_symbol",
        trade_date_expr,
        "double(id) AS adj_close",
        "timestamp(id) AS fetched_at",
    )
    prices_df = spark.range(4000).selectExpr(*columns)
    quality_df = price_plans.compute_feed_quality(prices_df)
    assert get_executed_plan(quality_df).count("Exchange") == 1
    monkeypatch.setattr(price_plans, "MIN_HOT_ROWS", 10)
    skew_aware_df = price_plans.compute_feed_quality(prices_df)
    assert get_executed_plan(skew_aware_df).count("Exchange") == 3 and sorted(
        skew_aware_df.collect()
    ) == sorted(quality_df.collect())


def test_point_in_time_inputs_are_exploded_by_month_after_last_shuffle(
    spark, sample_dir
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = re.findall(
            r"Exchange hashpartitioning.*",
            get_executed_plan(backtests.point_in_time_inputs(spark, sample_dir)),
        )
    assert shuffles and not any("month#" in shuffle for shuffle in shuffles)
