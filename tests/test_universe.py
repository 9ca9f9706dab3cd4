"""Tests for the universe jobs: outputs, configuration and issuer grouping."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit

from basinrank import MissingInputError, Settings
from basinrank.jobs import universe
from basinrank.plans.universe import investable
from basinrank.settings import UniverseRules
from tests.support import (
    assert_same_table,
    read_json_record,
    collect_by_key,
    listing,
    write_inputs,
)


def test_snapshot_from_csv_feed_and_json_registry(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(
        "symbol,name,exchange,assetType,ipoDate,delistingDate,status\r\n"
        'NULL,"Null, ""the"" Co",NYSE,Stock,2001-02-03,null,Active\r\n'
        "NULL,Later copy,NYSE,Stock,2005-01-01,null,Active\r\n"
        "B,Bee,XPAR,ETF,2017-02-30,2020-01-02,Delisted\r\n"
    )
    with pytest.raises(MissingInputError, match="issuer_registry"):
        universe.universe_snapshot(spark, tmp_path)
    entries = [{"cik": cik, "ticker": "NULL", "title": "Null"} for cik in (9, 4, 4)]
    (tmp_path / "issuer_registry.json").write_text("\n".join(map(json.dumps, entries)))

    output_dir = tmp_path / "out"
    as_of = date(2024, 1, 31)
    universe.universe_snapshot(spark, tmp_path, output_dir)
    universe.universe_snapshot(
        spark, tmp_path, output_dir, settings=Settings(as_of=as_of)
    )
    assert sorted(
        map(tuple, spark.read.parquet(str(output_dir / "universe.parquet")).collect())
    ) == [
        (
            "B",
            "Bee",
            "XPAR",
            "ETF",
            None,
            date(2020, 1, 2),
            "Delisted",
            None,
            None,
            as_of,
        ),
        (
            "NULL",
            'Null, "the" Co',
            "NYSE",
            "Stock",
            date(2001, 2, 3),
            None,
            "Active",
            "NULL",
            4,
            as_of,
        ),
    ]
    sources = [
        str(tmp_path / name) for name in ("listings.csv", "issuer_registry.json")
    ]
    assert read_json_record(output_dir / "universe_metadata.json") == {
        "asof": "2024-01-31",
        "rows": 2,
        "sources": sources,
    }


def test_universe_rules_are_configurable(spark, tmp_path):
    listings = [
        listing("A"),
        listing("B", exchange="XZVL"),
        listing("C", name="Sea Fund"),
        listing("D", status="New"),
    ]
    input_dir = write_inputs(tmp_path, listings=listings)
    rules = replace(
        UniverseRules(),
        exchanges=("NYSE", "XZVL"),
        excluded_keywords=("A",),
        statuses=("Active", "New"),
    )
    assert set(
        collect_by_key(universe.investable_universe(spark, input_dir), "seq")
    ) == {"A"}
    custom_df = universe.investable_universe(
        spark, input_dir, settings=Settings(universe=rules)
    )
    assert set(collect_by_key(custom_df, "seq")) == set("BCD")


def test_investable_filter_is_idempotent(spark, awkward_dir):
    investable_df = universe.investable_universe(spark, awkward_dir)
    assert_same_table(
        investable(investable_df.withColumn("status", lit("Active")), UniverseRules()),
        investable_df,
    )


def test_issuer_groups_handle_long_chains_and_hubs(spark, tmp_path):
    chain = [f"C{i * 37 % 301:03d}" for i in range(301)]
    listings = [listing(symbol, isin=f"I{i // 2}") for i, symbol in enumerate(chain)]
    registry = [
        {"ticker": symbol, "cik": (i + 1) // 2} for i, symbol in enumerate(chain)
    ]
    hub = [f"H{i:03d}" for i in range(200)]
    listings += [
        *(listing(symbol, isin="HUB") for symbol in [*hub, None]),
        listing("X"),
        listing("Y"),
    ]
    # X and Y are connected only through an unlisted symbol.
    bridge_edges = [("X", 900), ("GONE", 900), ("GONE", 901), ("Y", 901)]
    registry += [{"ticker": ticker, "cik": cik} for ticker, cik in bridge_edges]

    groups_df = universe.issuer_groups(
        spark, write_inputs(tmp_path, listings=listings, issuer_registry=registry)
    )
    assert collect_by_key(groups_df, "group_symbol", "group_size") == (
        dict.fromkeys(chain, ("C000", 301))
        | dict.fromkeys(hub, ("H000", 200))
        | {"X": ("X", 1), "Y": ("Y", 1)}
    )
