"""End-to-end test of the scoring pipeline, from raw tables to published outputs."""

from __future__ import annotations

import pytest

from basinrank import MissingInputError, Settings
from basinrank.definitions import sql_definitions
from basinrank.jobs.full_run import full_scoring_run
from basinrank.settings import BoostingParams
from basinrank.sources.folder import Folder
from basinrank.sources.tables import EXPOSURE_MEASURES
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_table,
    read_csv_rows,
    collect_by_key,
    connect_duckdb,
    write_inputs,
)

# The assertions below hold for any number of trees.
SMALL_BOOSTING_PARAMS = BoostingParams(trees=3, learning_rate=0.3)


def test_failed_run_publishes_nothing_and_rerun_resumes(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    settings = Settings(ranker=SMALL_BOOSTING_PARAMS)
    del tables["return_labels"]
    late_prices = tables.pop("daily_prices")
    input_dir = write_inputs(tmp_path / "in", **tables)
    with pytest.raises(MissingInputError, match="daily_prices"):
        full_scoring_run(spark, input_dir, output_dir, settings=settings)
    fundamentals_table = Folder(spark, output_dir).versioned("fundamentals")
    assert (
        fundamentals_table.latest_version() == 1
        and not (output_dir / "deliveries").exists()
    )

    write_inputs(tmp_path / "in", daily_prices=late_prices)
    result_df = full_scoring_run(spark, input_dir, output_dir, settings=settings)
    assert fundamentals_table.latest_version() == 1
    (delivery_dir,) = (output_dir / "deliveries").iterdir()
    expected_outputs = {
        "leaderboard.csv",
        "percentile_rankings.csv",
        "ranker_metrics.json",
        "label_regression",
    }
    assert (
        delivery_dir.name.startswith("2025-06-30")
        and {entry.name for entry in delivery_dir.iterdir()} == expected_outputs
    )
    percentiles = {
        row["symbol"]: float(row["ml_score_pct"])
        for row in read_csv_rows(delivery_dir / "leaderboard.csv")
    }
    assert percentiles == collect_by_key(result_df, "ml_score_pct")

    conn = connect_duckdb(input_dir)
    queries = sql_definitions()
    conn.register(
        "fundamentals", conn.sql(queries["fundamentals_resume"]).to_arrow_table()
    )
    labels = conn.sql(queries["adjusted_labels"]).select(
        "symbol, round(target, 10) AS target"
    )
    conn.register("return_labels", labels.to_arrow_table())
    ranks = conn.sql(queries["model_features"]).select("symbol, target_rank")
    model_independent_cols = [
        "symbol",
        "sector",
        *EXPOSURE_MEASURES,
        "target",
        "target_rank",
    ]
    expected = (
        conn.sql(queries["exposure_features"])
        .join(labels, "symbol")
        .join(ranks, "symbol")
        .select(*model_independent_cols)
    )
    assert_same_table(
        result_df.select(*model_independent_cols), expected.to_arrow_table()
    )
