"""Tests for the CSV reader against Python's csv module across split sizes. Inputs are deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from basinrank import MalformedInputError
from basinrank.sources import csv_files
from basinrank.sources.readers import read_table
from basinrank.sources.scratch import pin
from basinrank.sources.tables import COMPANY_PROFILES, Table
from tests.support import configured, collect_by_key

COLUMN_NAMES = [f"column{i}" for i in range(6)]
TABLE = Table("garbled", {"seq": "bigint", **dict.fromkeys(COLUMN_NAMES, "string")})
FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    ',"',
    '",',
    "\n",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    "a",
    "é水",
    '5" pipe',
    "\\",
]


@pytest.fixture
def split_at(spark, monkeypatch):
    """Return a function that sets the input split size for CSV files without affecting intermediate tables."""

    def read_lines(split_bytes: int, read_fn, *args):
        with configured(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.maxPartitionNum": 8,
            },
        ):
            return pin(read_fn(*args))

    return lambda split_bytes: monkeypatch.setattr(
        csv_files, "_lines", partial(read_lines, split_bytes, csv_files._lines)
    )


def garbled(seed: int) -> tuple[str, list[tuple]]:
    """Return fuzzed CSV text with no unclosed quotes, along with its expected rows."""
    text = (
        "\n" * (seed % 3 * 30)
        + ",".join(COLUMN_NAMES)
        + "\n"
        + "".join(random.Random(seed).choices(FRAGMENTS, k=90))
    )
    if list(csv.reader(io.StringIO(f"{text}\nend", newline="")))[-1] != ["end"]:
        text += '"'
    lines = io.StringIO(text, newline="").readlines()
    rows = []
    start_line = 0
    for row in (reader := csv.reader(lines)):
        if lines[start_line].strip():
            rows.append(tuple([*row, *[""] * len(COLUMN_NAMES)][: len(COLUMN_NAMES)]))
        start_line = reader.line_num
    return text, rows[1:]


@pytest.mark.parametrize(("split_bytes", "files"), [(2**27, 200), (61, 25), (5, 3)])
def test_rows_and_order_match_python_parser_for_any_split_size(
    spark, tmp_path, split_at, split_bytes, files
):
    (tmp_path / "garbled.csv").mkdir()
    expected = []
    for seed in range(files):
        text, rows = garbled(seed)
        (tmp_path / "garbled.csv" / f"{seed:03d}").write_bytes(text.encode())
        expected += rows
    split_at(split_bytes)
    rows_by_seq = collect_by_key(
        read_table(spark, tmp_path / "garbled.csv", TABLE).fillna(""),
        *COLUMN_NAMES,
        key="seq",
    )
    assert [rows_by_seq[seq] for seq in sorted(rows_by_seq)] == expected


@pytest.mark.parametrize(
    "sector",
    ['Pulp, "Paper"', "two\nlines", "a,\n" * 1000],
    ids=["quotes", "break", "long"],
)
def test_large_file_is_read_in_parallel_regardless_of_content(
    spark, tmp_path, large_data_plans, split_at, sector
):
    sectors = [sector if i % 100 == 0 else "plain" for i in range(500)]
    lines = "".join(
        '5" pipe,"{}","",6" x\n'.format(text.replace('"', '""')) for text in sectors
    )
    (tmp_path / "profiles.csv").write_text(f"symbol,sector,country,size\n{lines}")
    split_at(1000)
    df = read_table(spark, tmp_path / "profiles.csv", COMPANY_PROFILES)
    actual = df.select(
        "seq", "symbol", "sector", "country", spark_partition_id()
    ).collect()
    assert [row[1:4] for row in sorted(actual)] == [
        ('5" pipe', text, "") for text in sectors
    ]
    assert len({row[-1] for row in actual}) > 1


def test_unclosed_quote_raises_error(spark, tmp_path):
    (tmp_path / "profiles.csv").write_text(
        'symbol,sector\nA,Mining\nB,"Pulp\nC,Banks\n'
    )
    with pytest.raises(MalformedInputError, match="last 2 lines of .*profiles.csv"):
        read_table(spark, tmp_path / "profiles.csv", COMPANY_PROFILES)


def test_multiline_rows_are_reread_without_joining_on_line(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "a,b\n" + "".join(f'{i},"x\ny"\n' for i in range(30))
    )
    (df,) = csv_files.read_rows_by_header(spark, [str(tmp_path / "notes.csv")]).values()
    assert "Join [line#" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(df.collect()) == [(1 + 2 * i, [str(i), '"x\ny"']) for i in range(30)]


def test_rows_can_span_line_ranges_within_a_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RANGE_LINES", 3)
    texts = ["x" + "\n" * (i % 9) + '"' * (i % 2) for i in range(40)]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([COLUMN_NAMES[:2], *enumerate(texts)])
    df = (
        read_table(spark, str(tmp_path / "notes.csv"), TABLE)
        .orderBy("seq")
        .select(*COLUMN_NAMES[:2])
    )
    assert df.collect() == [(str(i), text) for i, text in enumerate(texts)]
