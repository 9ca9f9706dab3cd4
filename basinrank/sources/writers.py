"""Write job outputs. Each output is a directory of part files that is overwritten on every write."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basinrank.functions.numeric import finite
from basinrank.sources.files import require_overwritable

# Preserve leading and trailing whitespace, and escape quotes by doubling them as per RFC 4180.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read the result back, so that downstream steps do not recompute it."""
    rows.write.mode("overwrite").parquet(require_overwritable(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header in each part file. Sort order is preserved across files in filename order."""
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        require_overwritable(rows.sparkSession, path)
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines, keeping null fields. NaN and infinite doubles become null, as JSON cannot represent them."""
    sanitised_df = rows.withColumns(
        {name: finite(name) for name, dtype in rows.dtypes if dtype == "double"}
    )
    sanitised_df.write.mode("overwrite").json(
        require_overwritable(rows.sparkSession, path), ignoreNullFields=False
    )
