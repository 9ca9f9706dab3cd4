"""Shared test helpers: input table builders, DuckDB views over a data directory, and table assertions."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from basinrank.operators import lookup, ranking
from basinrank.plans import prices
from basinrank.sources import tables

FIRST_DAY = date(2025, 1, 1)
INPUT_TABLES = {
    table.name: table
    for table in (
        tables.LISTINGS,
        tables.ISSUER_REGISTRY,
        tables.COMPANY_PROFILES,
        tables.SITES,
        tables.VENDOR_RECORDS,
        tables.FUNDAMENTALS,
        tables.DAILY_PRICES,
        tables.RETURN_LABELS,
        tables.STRESS_LOOKUP,
        tables.SECTOR_VULNERABILITY,
        tables.EXCHANGE_COUNTRY,
        tables.COUNTRY_ALIASES,
        tables.SECTOR_HISTORY,
        tables.FUNDAMENTALS_HISTORY,
        tables.SITE_HISTORY,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Omitted columns are null, except ``seq``, which gets the row index."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].columns.items()
        }
    )
    return pa.Table.from_pylist(
        [{"seq": index, **row} for index, row in enumerate(rows)], schema
    )


def write_inputs(input_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write the given input tables to ``input_dir`` as Parquet."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table_name, rows), input_dir / f"{table_name}.parquet"
        )
    return str(input_dir)


def table(columns: str, *rows: Sequence) -> list[dict]:
    """Build partial input rows as dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def listing(symbol: str | None, **fields: object) -> dict:
    """Build a listing row that is investable by default; ``fields`` override the defaults."""
    defaults = {
        "symbol": symbol,
        "name": f"{symbol} Inc",
        "exchange": "NYSE",
        "asset_type": "Stock",
        "status": "Active",
    }
    return defaults | fields


def make_price_series(
    symbol: str,
    closes: Sequence[float | None],
    start_date: date = FIRST_DAY,
    fetch: int = 1,
) -> list[dict]:
    """Build closing-price rows for consecutive days, all with the same ``fetched_at`` timestamp."""
    common_fields = {
        "vendor_symbol": symbol,
        "fetched_at": datetime(2025, 7, fetch, tzinfo=UTC),
    }
    return [
        common_fields | {"trade_date": start_date + timedelta(day), "adj_close": close}
        for day, close in enumerate(closes)
    ]


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs. They are unset on exit, so they must start at their defaults."""
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: disable size-based broadcast and AQE coalescing, and split groups."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, configured(spark, overrides):
        patch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(ranking, "SMALL_GROUP_ROWS", 0)
        patch.setattr(prices, "MIN_HOT_ROWS", 0)
        patch.setattr(prices, "MAX_COMPANIES_PER_LANE", 1)
        yield


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet input table in ``input_dir``."""
    conn = duckdb.connect()
    for table_name in INPUT_TABLES:
        if (path := Path(input_dir) / f"{table_name}.parquet").exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return conn


def collect_by_key(df: DataFrame, *columns: str, key: str = "symbol") -> dict:
    """Collect a dict mapping ``key`` to the column value, or to a tuple for several columns. Fail on duplicate keys."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_csv_rows(output_dir: Path) -> list[dict]:
    """Read all rows from a CSV output directory, in part-file order."""
    rows = []
    for part_file in sorted(output_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def read_json_record(output_dir: Path) -> dict:
    """Read the single record from a JSON output directory."""
    (line,) = (
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    )
    return json.loads(line)


def assert_rows(actual: DataFrame, *expected: Sequence) -> None:
    """Assert that the rows, sorted with nulls first, equal ``expected``, with a tolerance of 1e-9 for numbers."""
    actual_rows = sorted(
        map(tuple, actual.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert actual_rows == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, int | float)
                else value
            )
            for value in row
        )
        for row in expected
    ]


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order, with a tolerance of 1e-9 for floats.

    The non-float, non-nested columns are used for sorting and must form a unique key.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = (data.sort_by(sort_keys) for data in (actual, expected))
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"
