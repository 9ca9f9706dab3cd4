"""Tests for distributed ranks, row numbers, quantiles and scaling, compared with pandas and NumPy on skewed data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from basinrank.functions.numeric import rank_to_percentile
from basinrank.operators import describe, ordering, ranking, scaling
from basinrank.sources.summaries import create_summary_df
from tests.support import collect_by_key

RANK_FUNCTIONS = {
    "mean": ranking.mean_rank,
    "dense": ranking.dense_rank,
    "from_top": ranking.dense_rank_from_top,
    "share": ranking.dense_share,
}


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data with a dominant group, a hot value (40% of rows), nulls, signed zeros and adjacent doubles."""
    rng = np.random.default_rng(1)
    size = 6_000
    edge_values = [0.0, -0.0, np.nan, 0.5, np.nextafter(0.5, 1), 1e300]
    skewed_values = rng.choice(edge_values, size, p=[0.4, 0.4, 0.1, 0.04, 0.04, 0.02])
    return pd.DataFrame(
        {
            "id": np.arange(size),
            "group": [
                *rng.choice(
                    ["large", "small", "tiny"], size - 1, p=[0.8, 0.199, 0.001]
                ),
                "alone",
            ],
            "x": np.where(
                rng.random(size) < 0.5, skewed_values, rng.normal(size=size).round(2)
            ),
            "y": rng.normal(size=size).round(1),
        }
    )


def create_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)


def values(spark, numbers):
    return create_summary_df(spark, enumerate(numbers), "id bigint, x double")


def collect_ordered_by_id(df, column):
    return [value for _, value in sorted(collect_by_key(df, column, key="id").items())]


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("by", [(), ("group",)])
def test_ranks_match_pandas(spark, skewed, by, split, request):
    if split:
        request.getfixturevalue("large_data_plans")
    actual = (
        ranking.with_ranks(create_df(spark, skewed), {"x": RANK_FUNCTIONS}, by)
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    x = skewed.groupby(list(by))["x"] if by else skewed["x"]
    assert list(actual.columns.sort_values()) == sorted(
        [*skewed.columns, *RANK_FUNCTIONS]
    )
    np.testing.assert_array_equal(actual["mean"], x.rank())
    np.testing.assert_array_equal(actual["dense"], x.rank(method="dense"))
    np.testing.assert_array_equal(
        actual["from_top"], x.rank(method="dense", ascending=False)
    )
    np.testing.assert_allclose(actual["share"], x.rank(method="dense", pct=True))


@pytest.mark.parametrize("by", [(), ("group",)])
def test_hot_key_is_spread_across_partitions(spark, large_data_plans, by):
    df = spark.range(8_000).select("id", lit("all").alias("group"), lit(1.0).alias("x"))
    ranked_df = ranking.with_ranks(df, {"x": RANK_FUNCTIONS}, by)
    partition_counts = ranked_df.groupBy(spark_partition_id(), "mean").count().collect()
    assert {row["mean"] for row in partition_counts} == {4_000.5}
    assert max(row["count"] for row in partition_counts) < 4_000


def test_percentiles_average_ties_and_round_half_to_even(spark):
    def compute_percentiles(numbers):
        rank_functions = {"p": lambda stats: rank_to_percentile(stats.mean, stats.rows)}
        return collect_ordered_by_id(
            ranking.with_ranks(values(spark, numbers), {"x": rank_functions}), "p"
        )

    assert compute_percentiles([10.0, 20.0, 20.0, 30.0, None]) == [
        25,
        62.5,
        62.5,
        100,
        None,
    ]
    assert compute_percentiles(map(float, range(32)))[0] == 3.12


def test_approximate_percentile_stays_within_error_bound_with_ties(spark, skewed):
    df = ranking.with_approximate_percentile(
        create_df(spark, skewed), "x", "p", max_error=2.0
    )
    actual = df.toArrow().to_pandas().sort_values("id")
    np.testing.assert_allclose(actual["p"], skewed["x"].rank(pct=True) * 100, atol=2.0)
    assert actual.dropna().sort_values("x")["p"].is_monotonic_increasing
    assert actual.groupby("x")["p"].nunique().max() == 1


@pytest.mark.parametrize("by", [(), ("group",)])
def test_row_numbers_and_ntiles_follow_sort_order(spark, skewed, large_data_plans, by):
    df = create_df(spark, skewed)
    positions = collect_by_key(
        ordering.with_position(df, ["y", "id"], by), "position", key="id"
    )
    tiles = collect_by_key(
        ordering.with_ntile(df, "tile", 7, ["y", "id"], by), "tile", key="id"
    )
    sorted_pdf = skewed.sort_values(["y", "id"])
    for _, group in sorted_pdf.groupby(list(by)) if by else [((), sorted_pdf)]:
        assert [positions[row_id] for row_id in group["id"]] == list(
            range(1, len(group) + 1)
        )
        for tile, row_ids in enumerate(
            np.array_split(group["id"].to_numpy(), 7), start=1
        ):
            assert all(tiles[row_id] == tile for row_id in row_ids)


def test_top_n_returns_first_rows_with_positions(spark, skewed):
    actual = collect_by_key(
        ordering.top_n(create_df(spark, skewed), 25, [desc("y"), "id"]),
        "id",
        key="position",
    )
    assert actual == dict(
        enumerate(
            skewed.sort_values(["y", "id"], ascending=[False, True])["id"][:25], start=1
        )
    )


def test_top_n_returns_all_rows_when_n_exceeds_row_count(spark, large_data_plans):
    top_df = ordering.top_n(spark.range(0, 20, 1, 4), 100, [desc("id")])
    assert collect_by_key(top_df, "position", key="id") == {
        row_id: 20 - row_id for row_id in range(20)
    }


def test_exact_quantiles_match_numpy(spark, skewed, large_data_plans):
    probabilities = [0.0, 0.05, 0.123, 0.5, 0.95, 1.0]
    df = create_df(spark, skewed).withColumn("nothing", lit(float("nan")))
    quantiles = describe.exact_quantiles(df, ["x", "y", "nothing"], probabilities)
    for column in ("x", "y"):
        np.testing.assert_allclose(
            quantiles[column], np.nanquantile(skewed[column], probabilities), rtol=1e-12
        )
    assert set(quantiles["nothing"]) == {None}
    assert describe.exact_quantiles(
        values(spark, [1.0, 2.0, 3.0, 4.0]), ["x"], [0.5]
    ) == {"x": (2.5,)}


def test_z_scores_are_zero_for_groups_without_variance(spark):
    groups = {
        "varied": [1.0, 2.0, 3.0, None],
        "equal": [*[0.3] * 246, None],
        "single": [7.0],
        "void": [None],
    }
    records = [(name, x) for name, numbers in groups.items() for x in numbers]
    df = create_summary_df(
        spark,
        [(row_id, *record) for row_id, record in enumerate(records)],
        "id int, g string, x double",
    )
    assert collect_ordered_by_id(scaling.with_z_scores(df, {"x": "z"}, ["g"]), "z") == [
        -1,
        0,
        1,
        None,
        *[0] * 249,
    ]


@pytest.mark.parametrize(
    ("numbers", "scaled"),
    [
        ([1.0, 3.0, None], [1, 0, None]),
        ([4.0, 4.0, None], [0.5, 0.5, 0.5]),
        ([None, None], [None, None]),
        ([-1.5e308, 0.0, 1.5e308], [1, 0.5, 0]),
    ],
)
def test_min_max_scale_when_lower_is_better(spark, numbers, scaled):
    df = values(spark, numbers)
    score = scaling.min_max_scale(
        "x", scaling.compute_column_bounds(df, ["x"])["x"], higher_is_better=False
    )
    assert collect_ordered_by_id(df.withColumn("score", score), "score") == scaled


def test_scales_scores_from_0_to_100(spark):
    raw_scores = [
        0.9950849982764468,
        0.9694347053879316,
        0.0214599690202384,
        0.0089684637713682,
    ]
    scaled = collect_ordered_by_id(
        scaling.with_0_to_100_scale(values(spark, raw_scores), "x", "score", 100.0),
        "score",
    )
    assert scaled == [100, pytest.approx(97.398858), pytest.approx(1.266737), 0]
    assert collect_ordered_by_id(
        scaling.with_0_to_100_scale(values(spark, [7.0, 7.0]), "x", "score", 50.0),
        "score",
    ) == [50, 50]
