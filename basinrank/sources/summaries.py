"""Move small summaries, such as per-sector totals, between DataFrames and the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basinrank.errors import SummaryTooLargeError

MAX_SUMMARY_ROWS = 1_000_000


def collect_summary(
    summary: DataFrame, what: str, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect ``summary`` to the driver, raising an error rather than truncating if it exceeds ``max_rows``."""
    rows = summary.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SummaryTooLargeError(f"There are more than {max_rows:,} {what}")
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
