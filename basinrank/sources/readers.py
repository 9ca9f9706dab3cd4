"""Read Parquet, CSV or JSON Lines into a table's declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    get,
    lit,
    map_filter,
    monotonically_increasing_id,
    when,
)

from basinrank.errors import MissingInputError
from basinrank.functions.numeric import parse_decimal
from basinrank.sources import files
from basinrank.sources.csv_files import field_value, read_rows_by_header
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.tables import Table
from basinrank.sources.versioned import VERSIONS_SUFFIX, VersionedTable

# Map column holding the string values of a row's undeclared CSV columns, keyed by lowercase header.
OTHER_COLUMNS = "other_columns"

# If only some rows in a file have a ``seq``, the rows without one sort after them.
_FALLBACK_SEQ_START = 2**62


@dataclass(frozen=True)
class EditableTable:
    """A table backed by manually edited CSV files. ``rows`` preserves user-added columns in ``other_columns``.

    ``headers`` lists the source headers in order, each paired with the declared column it maps to, or None.
    """

    rows: DataFrame
    headers: list[tuple[str, str | None]]

    @classmethod
    def read(cls, spark: SparkSession, path: str | None, table: Table) -> EditableTable:
        """Read like ``read_table``. The raw ``seq`` value is preserved too, as jobs drop ``seq`` after deduplication."""
        if not str(path).rstrip("/").endswith(".csv"):
            return cls(read_table(spark, path, table), [])
        return _read_csv(spark, [path], table)

    def under_own_headers(self, df: DataFrame) -> DataFrame:
        """Restore the source files' columns and headers, followed by any declared columns the files lacked."""
        declared_columns = df.drop(OTHER_COLUMNS).columns
        output_columns = {}
        undeclared_headers = {
            header.lower() for header, name in self.headers if name is None
        }
        passthrough_map = (
            col(OTHER_COLUMNS)
            if OTHER_COLUMNS in df.columns
            else lit(None).cast("map<string, string>")
        )
        for header, name in [*self.headers, *zip(declared_columns, declared_columns)]:
            if name is None:
                output_columns.setdefault(
                    (None, header.lower()),
                    passthrough_map[header.lower()].alias(header),
                )
            elif header.lower() not in undeclared_headers:
                output_columns.setdefault((name, None), col(name).alias(header))
        return df.select(*output_columns.values())


def read_table(spark: SparkSession, path: str | None, table: Table) -> DataFrame:
    """Read the file or directory at ``path``, inferring the format from its extension and defaulting to Parquet."""
    if path is None and table.required:
        raise MissingInputError(f"No location is given for the table {table.name}")
    if path is None or not _filter_existing_paths(spark, [path], table):
        return empty_table(spark, table)
    path = str(path).rstrip("/")
    if path.endswith(".csv"):
        return read_csv(spark, [path], table)
    if path.endswith(".json"):
        df = spark.read.schema(table.ddl).json(path, mode="FAILFAST")
        seq_columns = (
            {"seq": coalesce("seq", monotonically_increasing_id())}
            if "seq" in table.columns
            else {}
        )
        return df.withColumns(seq_columns)
    source_df = (
        VersionedTable(spark, path).read()
        if path.endswith(VERSIONS_SUFFIX)
        else spark.read.parquet(path)
    )
    return conform_to_schema(source_df, table)


def read_csv(
    spark: SparkSession, paths: Sequence[str], table: Table, first_line: int = 0
) -> DataFrame:
    """Read CSV files and directories as one table, resolving each file's columns from its own header.

    Columns are matched and cast as in ``conform_to_schema``. Short rows are padded with nulls, and extra fields
    are dropped. A missing ``seq`` defaults to the row's line number, counting from ``first_line``.
    """
    return _read_csv(spark, paths, table, first_line).rows.drop(OTHER_COLUMNS)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return create_summary_df(spark, [], table.ddl)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema exactly.

    Name matching ignores case, whitespace and underscores. Unknown columns are dropped; missing columns
    and malformed values become null. If the source has no ``seq``, rows are numbered in read order.
    """
    if df.dtypes == list(table.columns.items()):
        return df
    source_columns = [
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    return df.select(
        *_build_declared_columns(
            source_columns,
            _match_header_positions(df.columns, table),
            table,
            monotonically_increasing_id(),
        )
    )


def _read_csv(
    spark: SparkSession, paths: Sequence[str], table: Table, first_line: int = 0
) -> EditableTable:
    paths = _filter_existing_paths(spark, paths, table)
    dfs = []
    headers = []
    for header, df in (read_rows_by_header(spark, paths) if paths else {}).items():
        positions, values = _match_header_positions(header, table), [
            field_value(get("fields", position)) for position in range(len(header))
        ]
        declared_by_position = {
            position: name for name, position in positions.items() if name != "seq"
        }
        header_mapping = [
            (name, declared_by_position.get(position))
            for position, name in enumerate(_disambiguate_header(header))
        ]
        passthrough_columns = {
            name.lower(): value
            for (name, declared_name), value in zip(header_mapping, values)
            if declared_name is None
        }
        declared_columns = _build_declared_columns(
            [(value, "string") for value in values],
            positions,
            table,
            col("line") + first_line,
        )
        dfs.append(
            df.select(
                *declared_columns,
                *(
                    [_non_null_map(passthrough_columns).alias(OTHER_COLUMNS)]
                    if passthrough_columns
                    else []
                ),
            )
        )
        headers += header_mapping
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return EditableTable(
        reduce(union, dfs) if dfs else empty_table(spark, table), headers
    )


def _build_declared_columns(
    source_columns: list[tuple[Column, str]],
    positions: dict[str, int],
    table: Table,
    default_seq: Column,
) -> list[Column]:
    """Build the declared columns from (column, type) source pairs, using ``default_seq`` where ``seq`` is missing."""

    def build_column(name: str, dtype: str) -> Column:
        if name not in positions:
            return default_seq if name == "seq" else lit(None).cast(dtype)
        value, source_dtype = source_columns[positions[name]]
        value = (
            parse_decimal(value)
            if (source_dtype, dtype) == ("string", "double")
            else value.try_cast(dtype)
        )
        return (
            coalesce(value, default_seq + _FALLBACK_SEQ_START)
            if name == "seq"
            else value
        )

    return [
        build_column(name, dtype).alias(name) for name, dtype in table.columns.items()
    ]


def _match_header_positions(headers: Sequence[str], table: Table) -> dict[str, int]:
    """Map each declared column present to the position of the first header matching its name, or else its alias."""
    first_positions = {
        _normalise_header(header): position
        for position, header in reversed(list(enumerate(headers)))
    }
    candidates = (
        (name, candidate)
        for name in table.columns
        for candidate in (table.aliases.get(name, name), name)
    )
    return {
        name: first_positions[_normalise_header(candidate)]
        for name, candidate in candidates
        if _normalise_header(candidate) in first_positions
    }


def _normalise_header(header: str) -> str:
    return re.sub(r"[\s_]+", "", header).lower()


def _disambiguate_header(header: Sequence[str]) -> list[str]:
    """Suffix blank and duplicate column names with their position."""
    lowercase_names = [name.lower() for name in header]
    return [
        name if name and lowercase_names.index(name.lower()) == i else f"{name}#{i}"
        for i, name in enumerate(header)
    ]


def _non_null_map(columns: dict[str, Column]) -> Column:
    """Build a map of the non-null values, or null if there are none, so an all-null column leaves rows unchanged."""
    entries = create_map(
        *(expr for name in sorted(columns) for expr in (lit(name), columns[name]))
    )
    return when(
        coalesce(*columns.values()).isNotNull(),
        map_filter(entries, lambda _, value: value.isNotNull()),
    )


def _filter_existing_paths(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> list[str]:
    if table.required:
        return [
            files.require_exists(spark, str(path), f"the table {table.name}")
            for path in paths
        ]
    return [str(path) for path in paths if files.exists(spark, path)]
