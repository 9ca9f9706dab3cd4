"""Tests that jobs avoid redundant joins, parsing and cleaning of their inputs."""

from __future__ import annotations

import json

from pyspark.sql.functions import udf

from basinrank import Settings
from basinrank.jobs.fundamentals import fundamentals_resume
from basinrank.jobs.inputs import Inputs
from basinrank.jobs.profiles import populate_profiles
from basinrank.jobs.ranker import score_unlabelled
from basinrank.jobs.stored import StoredTable
from basinrank.plans import profiles, vendor
from basinrank.settings import BoostingParams
from basinrank.sources.folder import Folder
from basinrank.sources.tables import SITES
from tests.support import collect_by_key, listing, write_inputs


def answer(symbol: str, **payload: object) -> dict:
    """Build a synthetic vendor response record."""
    return {"symbol": symbol, "feed": "info", "payload": json.dumps(payload)}


def spy_on_parsed_symbols(monkeypatch, parser_name: str) -> list[str]:
    """Patch the named vendor parser and return a list that captures the symbol of every record passed to it."""
    symbols = []
    original_parser = getattr(vendor, parser_name)

    def spy(records_df, *args):
        symbols.extend(record.symbol for record in records_df.collect())
        return original_parser(records_df, *args)

    monkeypatch.setattr(vendor, parser_name, spy)
    return symbols


def test_selects_unlabelled_companies_without_anti_join(spark, tmp_path):
    targets = [
        ("A", 0.1),
        ("A", 0.1),
        ("B", 0.3),
        ("B", None),
        ("C", float("nan")),
        ("D", None),
        (None, 0.2),
    ]
    labels = [{"symbol": symbol, "target": target} for symbol, target in targets]
    input_dir = write_inputs(
        tmp_path, listings=list(map(listing, "ABCDE")), return_labels=labels
    )
    scored_df = score_unlabelled(
        spark, input_dir, settings=Settings(ranker=BoostingParams(trees=2))
    )
    assert sorted(row.symbol for row in scored_df.collect()) == ["C", "D", "E"]
    assert "LeftAnti" not in scored_df._jdf.queryExecution().optimizedPlan().toString()


def test_resumed_load_only_parses_records_for_missing_symbols(
    spark, tmp_path, monkeypatch
):
    records = [answer(symbol, priceToBook=i) for i, symbol in enumerate("ABBC")]
    existing_rows = [{"symbol": "A", "pb": 9.0}]
    parsed_symbols = spy_on_parsed_symbols(monkeypatch, "ratio_records")
    input_dir = write_inputs(
        tmp_path,
        listings=list(map(listing, "AB")),
        fundamentals=existing_rows,
        vendor_records=records,
    )
    assert collect_by_key(fundamentals_resume(spark, input_dir), "pb", "origin") == {
        "A": (9, "stored"),
        "B": (2, "added"),
    }
    assert parsed_symbols == ["B", "B"]


def test_populate_profiles_only_parses_records_for_symbols_without_profile(
    spark, tmp_path, monkeypatch
):
    records = [answer(symbol, sector="Ores") for symbol in "ABC"]
    parsed_symbols = spy_on_parsed_symbols(monkeypatch, "profile_records")
    existing_rows = [{"symbol": "A", "sector": "Food"}]
    input_dir = write_inputs(
        tmp_path,
        listings=list(map(listing, "AB")),
        company_profiles=existing_rows,
        vendor_records=records,
    )
    assert collect_by_key(populate_profiles(spark, input_dir), "sector") == {
        "A": "Food",
        "B": "Ores",
    }
    assert parsed_symbols == ["B"]


def test_edited_file_is_cleaned_once_to_detect_and_apply_changes(spark, tmp_path):
    cleaned_row_count = spark.sparkContext.accumulator(0)
    folder = Folder(spark, tmp_path)
    counting_udf = udf(
        lambda symbol: cleaned_row_count.add(1) or symbol
    ).asNondeterministic()

    def write_and_resume(csv_rows: str, clean_fn) -> dict:
        (tmp_path / "sites.csv").write_text(f"symbol,site_id,country\n{csv_rows}")
        return collect_by_key(
            StoredTable(
                Inputs(spark, folder.path, Settings()), folder, SITES, clean_fn
            ).resume(),
            "country",
        )

    assert write_and_resume("A,1,FR\nB,1,DE\nC,1,IT\n", profiles.stored_sites) == {
        "A": "FR",
        "B": "DE",
        "C": "IT",
    }
    after_edit = write_and_resume(
        "A,1,FR\nB,1,ES\n",
        lambda raw_df: profiles.stored_sites(
            raw_df.withColumn("symbol", counting_udf("symbol"))
        ),
    )
    assert (after_edit, cleaned_row_count.value) == ({"A": "FR", "B": "ES"}, 2)
