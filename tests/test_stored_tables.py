"""Tests for jobs that load stored tables incrementally: batching, crash recovery and idempotency."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime

import pytest

from basinrank import EmptyInputError, Settings
from basinrank.definitions import sql_definitions
from basinrank.jobs import exposure, fundamentals, profiles
from basinrank.jobs.inputs import Inputs
from basinrank.jobs.rescoring import refresh_files, rescore
from basinrank.sources import files
from basinrank.sources.folder import Folder
from basinrank.sources.tables import RATIOS
from basinrank.sources.versioned import VersionedTable
from tests.support import (
    assert_same_table,
    read_csv_rows,
    collect_by_key,
    listing,
    connect_duckdb,
    write_inputs,
)


class Stopped(Exception):
    """Raised to simulate the process terminating mid-run."""


def inject_crash_after_batches(monkeypatch: pytest.MonkeyPatch, batches: int) -> None:
    original_append = VersionedTable.append
    remaining_batches = iter(range(batches))

    def append_or_crash(table, df):
        if next(remaining_batches, None) is None:
            raise Stopped
        original_append(table, df)

    monkeypatch.setattr(VersionedTable, "append", append_or_crash)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (profiles.populate_profiles, "company_profiles"),
        (fundamentals.fundamentals_resume, "fundamentals"),
    ],
)
def test_crashed_run_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, caplog, job, table
):
    caplog.set_level(logging.INFO, "basinrank")
    settings = Settings(symbols_per_batch=3)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(Stopped):
        inject_crash_after_batches(monkeypatch, batches=1)
        job(spark, awkward_dir, tmp_path, settings=settings)
    assert (
        Folder(spark, tmp_path)
        .versioned(table)
        .read()
        .filter("origin = 'added'")
        .count()
        == 3
    )

    result_df = job(spark, awkward_dir, tmp_path, settings=settings)
    assert_same_table(
        result_df,
        connect_duckdb(awkward_dir)
        .sql(sql_definitions()[job.__name__])
        .to_arrow_table(),
    )
    batch_logs = [
        record.args for record in caplog.records if record.name.endswith("stored")
    ]
    assert max(added for added, _, _ in batch_logs) <= 3
    assert (
        sum(added for added, _, _ in batch_logs)
        == result_df.filter("origin = 'added'").count()
    )
    assert batch_logs[-1][2] == result_df.count()


def test_raises_and_writes_nothing_without_valid_symbols(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", listings=[listing("X-U")], vendor_records=[]
    )
    with pytest.raises(EmptyInputError):
        profiles.populate_profiles(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_quota_runs_advance_and_only_write_tables_with_new_rows(spark, tmp_path):
    # Synthetic vendor responses.
    payloads = {"A": {"Sector": "Mining"}, "B": {"Country": "vm"}, "C": {}}
    records = [
        {"symbol": symbol, "feed": "overview", "payload": json.dumps(payload)}
        for symbol, payload in payloads.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        listings=[listing(symbol) for symbol in payloads],
        vendor_records=records,
    )

    def run():
        result_df = profiles.populate_profiles_quota(
            spark, data_dir, data_dir, settings=Settings(profile_quota=1)
        )
        versions = [
            Folder(spark, data_dir).versioned(name).latest_version()
            for name in ("company_profiles", "sites")
        ]
        return list(map(tuple, result_df.collect())), versions

    assert run() == ([("A", 1, "Mining", None, True, False)], [1, -1])
    assert run() == ([("B", 1, None, "VM", True, True)], [2, 1])
    assert run() == ([("C", 1, None, None, False, False)], [2, 1])
    sites_df = profiles.default_sites(spark, data_dir, data_dir)
    assert list(map(tuple, sites_df.collect())) == [
        ("B", "B_ANY_1", "VM", "ANY", None, None, "1.0", "added")
    ]


def test_exposure_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = (
        exposure.refreshed_exposure(spark, awkward_dir, tmp_path)
        .drop("stress_before", "site_source")
        .toArrow()
    )
    second_run = exposure.refreshed_exposure(spark, [tmp_path, awkward_dir])
    assert_same_table(second_run.drop("stress_before", "site_source"), first_run)


def test_fundamentals_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_ratios = collect_by_key(
        fundamentals.fundamentals_upsert(spark, awkward_dir, tmp_path), *RATIOS
    )
    rerun_df = fundamentals.fundamentals_upsert(spark, awkward_dir, tmp_path)
    assert (
        collect_by_key(
            Folder(spark, tmp_path).versioned("fundamentals").read(), *RATIOS
        )
        == collect_by_key(rerun_df, *RATIOS)
        == first_ratios
    )
    assert set(collect_by_key(rerun_df, "action").values()) == {"kept", "updated"}


def test_full_load_overwrites_previous_output(spark, awkward_dir, tmp_path):
    fundamentals.fundamentals_full_load(spark, awkward_dir, tmp_path)
    loaded_df = fundamentals.fundamentals_full_load(spark, awkward_dir, tmp_path)
    written_rows = [
        (row["symbol"], int(row["seq"]))
        for row in read_csv_rows(tmp_path / "fundamentals.csv")
    ]
    assert sorted(written_rows) == sorted(collect_by_key(loaded_df, "seq").items())


def write_vendor_inputs(input_dir) -> str:
    """Write inputs with three listings and synthetic vendor records for two: B in May and June, and C in June."""
    fetches = [("B", 5, 1), ("B", 6, 2), ("C", 6, 3)]
    records = [
        {
            "symbol": symbol,
            "feed": "info",
            "fetched_at": datetime(2025, month, 1, tzinfo=UTC),
        }
        | {
            "payload": json.dumps(
                {"sector": "Vendor", "country": "VV", "priceToBook": pb}
            )
        }
        for symbol, month, pb in fetches
    ]
    lookup = [
        {"country": "VV", "baseline_water_stress": "1"},
        {"country": "HH", "baseline_water_stress": "5"},
    ]
    return write_inputs(
        input_dir,
        listings=list(map(listing, "ABC")),
        vendor_records=records,
        stress_lookup=lookup,
    )


@pytest.mark.parametrize("output", [".", "out"], ids=["in place", "to another folder"])
def test_rerun_merges_manual_edits_to_profiles_and_sites(spark, tmp_path, output):
    input_dir, output = write_vendor_inputs(tmp_path), tmp_path / output

    def run(profile_lines: str, site_lines: str):
        (tmp_path / "company_profiles.csv").write_text(
            f"symbol,sector\n{profile_lines}"
        )
        (tmp_path / "sites.csv").write_text(f"symbol,site_id,weight\n{site_lines}")
        merged_profiles = collect_by_key(
            profiles.populate_profiles(spark, input_dir, output), "sector", "origin"
        )
        return merged_profiles, collect_by_key(
            Folder(spark, output).versioned("sites").read(), "weight", key="site_id"
        )

    vendor_profile = ("Vendor", "added")
    assert run("A,Old\nGONE,Old", "A,a1,1\nA,a2,1\n,ownerless,1") == (
        {
            "A": ("Old", "stored"),
            "GONE": ("Old", "stored"),
            "B": vendor_profile,
            "C": vendor_profile,
        },
        {"a1": "1", "a2": "1", "ownerless": "1", "B_ANY_1": "1.0", "C_ANY_1": "1.0"},
    )
    write_inputs(tmp_path, vendor_records=[])
    assert run("A,New\nC,Entered", "A,a1,7\nB,b1,2\n,ownerless,3") == (
        {"A": ("New", "stored"), "B": vendor_profile, "C": ("Entered", "stored")},
        {"a1": "7", "b1": "2", "ownerless": "3", "C_ANY_1": "1.0"},
    )


def test_upserted_ratio_is_retained_until_its_source_row_is_edited(spark, tmp_path):
    data_dir = write_vendor_inputs(tmp_path)

    def run(job, lines: str):
        (tmp_path / "fundamentals.csv").write_text(f"symbol,pb\n{lines}")
        return collect_by_key(job(spark, data_dir, data_dir), "pb")

    assert run(fundamentals.fundamentals_upsert, "A,7\nB,7") == {"A": 7, "B": 2, "C": 3}
    assert run(fundamentals.fundamentals_upsert, "A,8\nB,7") == {"A": 8, "B": 2, "C": 3}
    assert run(fundamentals.fundamentals_resume, "A,9\nB,7") == {"A": 9, "B": 2, "C": 3}
    assert run(fundamentals.fundamentals_resume, "A,8\nB,9") == {"A": 8, "B": 9, "C": 3}


def test_full_load_resets_table_for_readers_and_subsequent_loads(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, fundamentals=[{"symbol": "A", "pb": 9}, {"symbol": "C", "pb": 9}]
    )
    cycle_df = fundamentals.fundamentals_rebuild_cycle(
        spark, write_vendor_inputs(tmp_path), data_dir
    )
    assert [
        collect_by_key(cycle_df.filter(f"run = {run}"), "pb") for run in (1, 2, 3)
    ] == [
        {"A": 9, "B": 1, "C": 9},
        {"B": 1},
        {"B": 1, "C": 3},
    ]
    assert collect_by_key(Inputs(spark, data_dir, Settings()).fundamentals, "pb") == {
        "B": 1,
        "C": 3,
    }


def test_manual_edits_to_outputs_propagate_to_exposure_and_rank_after_crash(
    spark, tmp_path
):
    input_dir = write_vendor_inputs(tmp_path)
    output_dir = tmp_path / "out"

    def run():
        return collect_by_key(
            rescore(spark, input_dir, output_dir),
            "sector",
            "n_sites",
            "w_stress_weighted",
            "rank",
        )

    assert run() == {
        "A": (None, 0, 2.5, 1),
        "B": ("Vendor", 1, 1, 1),
        "C": ("Vendor", 1, 1, 1),
    }
    assert {
        row["symbol"] for row in read_csv_rows(output_dir / "company_profiles.csv")
    } == {"B", "C"}
    manual_csv = (
        "symbol,sector,country,env_score,remark\nA,Hand,HH,9,kept\nB,Hand,HH,1,\n"
    )
    (output_dir / "company_profiles.csv" / "by-hand.csv").write_text(manual_csv)
    original_rename = files.rename

    def rename_and_crash(*args):
        original_rename(*args)
        raise Stopped

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(Stopped):
        monkeypatch.setattr(files, "rename", rename_and_crash)
        run()
    expected = {
        "A": ("Hand", 1, 5, 1),
        "B": ("Hand", 1, 1, 2),
        "C": ("Vendor", 1, 1, 2),
    }
    assert run() == expected == run()
    remarks = {
        row["symbol"]: row["remark"]
        for row in read_csv_rows(output_dir / "company_profiles.csv")
    }
    assert remarks == {"A": "kept", "B": "", "C": ""}
    assert [
        path.read_text()
        for path in output_dir.glob("company_profiles.versions/_edited/*/by-hand.csv")
    ] == [manual_csv]


def test_refresh_preserves_all_columns_and_original_headers(spark, tmp_path):
    input_dir = write_vendor_inputs(tmp_path)
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    header = ["Ref. No", "Ticker", "origin", "seq", "un`used", "Country", "a,b"]
    lines = [
        'Ref. No,Ticker,origin,seq,un`used,Country,"a,b"',
        "1,A,lost,,,VV,",
        '007,A," Île,\n""x"" ",9,,HH,NULL',
    ]
    (output_dir / "company_profiles.csv").write_text("\n".join(lines), "utf-8")
    (output_dir / "sites.csv").write_text("symbol,site_id,visited\n")

    refreshed_df = refresh_files(spark, input_dir, output_dir)
    extra_columns = {
        "ref. no": "007",
        "origin": ' Île,\n"x" ',
        "seq": "9",
        "a,b": "NULL",
    }
    assert collect_by_key(
        refreshed_df.filter("file_kind = 'profiles'"), "other_columns"
    ) == {"A": extra_columns, "B": None, "C": None}
    assert collect_by_key(refreshed_df.filter("file_kind = 'sites'"), "country") == {
        "A": "HH",
        "B": "VV",
        "C": "VV",
    }
    assert list(read_csv_rows(output_dir / "company_profiles.csv")[0])[:8] == [
        *header,
        "sector",
    ]
    assert [row["visited"] for row in read_csv_rows(output_dir / "sites.csv")] == [
        ""
    ] * 3
