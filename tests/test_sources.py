"""Tests for readers, writers, versioned tables and the shared checkpoint directory."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, desc, xxhash64

from basinrank import MissingInputError, SummaryTooLargeError
from basinrank.jobs.profiles import read_profile_files
from basinrank.sources import scratch
from basinrank.sources.folder import Folder
from basinrank.sources.readers import read_table
from basinrank.sources.summaries import collect_summary, create_summary_df
from basinrank.sources.tables import COMPANY_PROFILES, LISTINGS, SITES, Table
from basinrank.sources.versioned import DELETED_COLUMN
from basinrank.streaming.upkeep import save_changes
from tests.support import read_csv_rows, read_json_record, collect_by_key

TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    "NA",
    "NULL",
    "a,b",
    '"',
    '""',
    'say "hi"',
    ' "x" ',
    "back\\slash\\",
    '\\"',
    "#hash",
    "two\nlines",
    "\n",
    "dos\r\nlines",
    "return\r",
    "\rreturn",
    "Île\xa0",
    "\U0001f30a",
    "x" * 40_000,
]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    table = Table(
        "texts",
        {"first": "string", "id": "bigint", "number": "double", "last": "string"},
    )
    rows = [
        (text, index, None if index % 5 == 0 else 1e-9 / 7 * index, text)
        for index, text in enumerate(TEXTS)
    ]
    folder = Folder(spark, tmp_path / "with space")
    folder.write_csv("texts", create_summary_df(spark, rows, table.ddl).repartition(3))
    assert (
        list(
            map(
                tuple,
                read_table(spark, folder.find("texts"), table).orderBy("id").collect(),
            )
        )
        == rows
    )


def test_csv_preserves_sort_order_across_part_files(spark, tmp_path, large_data_plans):
    Folder(spark, tmp_path).write_csv("numbers", spark.range(500), order=[desc("id")])
    assert len(list((tmp_path / "numbers.csv").glob("part-*"))) > 1
    assert [int(row["id"]) for row in read_csv_rows(tmp_path / "numbers.csv")] == list(
        range(499, -1, -1)
    )


def test_json_keeps_null_fields_and_writes_non_finite_values_as_null(spark, tmp_path):
    metrics_df = create_summary_df(
        spark,
        [(None, float("nan"), float("inf"), 2)],
        "a double, b double, c double, d bigint",
    )
    Folder(spark, tmp_path).write_json("metrics", metrics_df)
    assert read_json_record(tmp_path / "metrics.json") == {
        "a": None,
        "b": None,
        "c": None,
        "d": 2,
    }


def test_writers_do_not_overwrite_manually_maintained_files(spark, tmp_path):
    (tmp_path / "folder.parquet").mkdir()
    manual_files = [tmp_path / "file.csv", tmp_path / "folder.parquet" / "notes.txt"]
    for path in manual_files:
        path.write_text("by hand")
    for write, name in ((Folder.write_csv, "file"), (Folder.write_parquet, "folder")):
        with pytest.raises(FileExistsError):
            write(Folder(spark, tmp_path), name, spark.range(1))
    assert [path.read_text() for path in manual_files] == ["by hand"] * 2


def test_profile_columns_are_resolved_by_header_per_file(spark, tmp_path):
    contents = {
        "plain.csv": 'seq,symbol,ticker,sector,env_score\n1,A,ignored,"",4.5\n2,,ignored,Mining,n/a\n',
        "from a spreadsheet [1].csv": "\N{BOM}seq, Ticker ,Country\r\n3,B,NA\r\n",
        "reversed.csv": "Env Score,re.mark,symbol,seq,,,Symbol\nInfinity,x,C,4\n 1e1 ,y,NULL,5,,,second\n",
        "header only.csv": "seq,symbol\n",
        "blank.csv": "",
    }
    for filename, content in contents.items():
        (tmp_path / filename).write_text(content, "utf-8")
    profiles_df = read_profile_files(
        spark, required=[tmp_path], optional=[tmp_path / "absent.csv"]
    )
    assert profiles_df.dtypes == list(COMPANY_PROFILES.columns.items())
    assert collect_by_key(
        profiles_df, "symbol", "sector", "country", "env_score", key="seq"
    ) == {
        1: ("A", None, None, 4.5),
        2: (None, "Mining", None, None),
        3: ("B", None, "NA", None),
        4: ("C", None, None, None),
        5: ("NULL", None, None, 10.0),
    }
    with pytest.raises(MissingInputError, match="absent.csv"):
        read_profile_files(spark, required=[tmp_path / "absent.csv"])


@pytest.mark.parametrize("name", ["absent.parquet", "absent.csv", "absent.json"])
def test_missing_table_is_empty_if_optional_and_raises_if_required(
    spark, tmp_path, name
):
    optional_df = read_table(spark, tmp_path / name, SITES)
    assert (optional_df.count(), optional_df.dtypes) == (0, list(SITES.columns.items()))
    for path in (tmp_path / name, None):
        with pytest.raises(MissingInputError, match="listings"):
            read_table(spark, path, LISTINGS)


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = Folder(spark, tmp_path).versioned("numbers")

    def read_ids():
        return sorted(row["id"] for row in table.read().collect())

    table.replace(spark.range(2))
    table.append(spark.range(2, 4))
    failing_df = spark.range(0, 50, 1, 5).filter(assert_true(col("id") < 45).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert read_ids() == [0, 1, 2, 3]
    table.replace(table.read().filter("id > 1"))
    assert (table.latest_version(), read_ids()) == (2, [2, 3])


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(3), "numbers", max_rows=3)) == 3
    with pytest.raises(SummaryTooLargeError, match="more than 3 numbers"):
        collect_summary(spark.range(4), "numbers", max_rows=3)


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )
    checkpointed_df = scratch.pin(spark.range(3))
    assert scratch.pin(checkpointed_df) is checkpointed_df


def test_scope_cleans_up_intermediates_and_release_only_deletes_checkpoints(
    spark, tmp_path
):
    checkpoint_dir = Path(urlparse(scratch.get_checkpoint_dir(spark)).path)
    output_folder = Folder(spark, tmp_path)
    initial_paths = set(checkpoint_dir.iterdir())
    source_df = scratch.checkpoint_as_table(spark.range(5))
    result_df = scratch.pin_result(
        spark,
        lambda: scratch.checkpoint_as_table(scratch.pin(source_df.filter("id > 1"))),
    )
    with pytest.raises(ZeroDivisionError):
        scratch.pin_result(
            spark, lambda: scratch.checkpoint_as_table(source_df).limit(1 // 0)
        )
    assert (len(set(checkpoint_dir.iterdir()) - initial_paths), result_df.count()) == (
        2,
        3,
    )
    for df in (
        source_df,
        result_df,
        result_df,
        output_folder.write_parquet("kept", spark.range(1)),
    ):
        scratch.release_checkpoint(df)
    assert set(checkpoint_dir.iterdir()) <= initial_paths and output_folder.find("kept")


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_upserts_and_deletes_match_reference_dict_and_compact_without_full_rewrite(
    spark, tmp_path
):
    table = Folder(spark, tmp_path).versioned("numbers")
    rng = random.Random(0)
    schema = "key long, value long"
    table.replace(
        spark.range(0, 5000, 1, 1).select("id", xxhash64("id")).toDF("key", "value")
    )
    expected = collect_by_key(table.read(), "value", key="key")
    for version in range(1, 14):
        changes = [
            (key, version, rng.random() < 0.4)
            for key in rng.sample([None, -1, 0, 1, 2, 3], 3)
        ]
        changes_df = create_summary_df(
            spark, changes, f"{schema}, {DELETED_COLUMN} boolean"
        ).coalesce(1)
        save_changes(table, changes_df, ["key"])
        for key, value, is_deleted in changes:
            expected.pop(key, None)
            expected |= {} if is_deleted else {key: value}
        assert (
            collect_by_key(
                Folder(spark, tmp_path).versioned("numbers").read(), "value", key="key"
            )
            == expected
        )
        assert table.latest_version() == version and len(table.current_folders()) <= 6
    assert [path.name for path in tmp_path.glob("*/*whole*")] == ["00000000-whole"]
    with pytest.raises(ValueError, match="must be merged"):
        table.append(changes_df)
