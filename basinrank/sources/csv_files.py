"""Read CSV files of any size in parallel, including files with line breaks inside quoted values.

A quote opens a quoted value only at the start of a field, a doubled quote inside it is an escaped quote, and any
other quote is literal text. Whether a line ends inside quotes therefore depends only on the line and its starting
quote state. Tasks read the lines in their byte ranges and evaluate both starting states. A prefix scan over the
ranges then resolves each range's actual state and line offset. Every file goes through these steps, so the parsed
rows never depend on split boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    last,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from basinrank.errors import MalformedInputError
from basinrank.operators.lookup import broadcast_if_small
from basinrank.sources.files import escape_glob
from basinrank.sources.scratch import checkpoint_as_table
from basinrank.sources.summaries import collect_summary, create_summary_df

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
# Each task's input split is subdivided into ranges of at most this many lines.
RANGE_LINES = 2**16

_RANGE = ["file", "offset", "run"]
_RANGE_TYPES = "file string, offset long, run long"


def read_rows_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[str, ...], DataFrame]:
    """Map each distinct header under ``paths`` to a DataFrame of its rows, with a ``line`` number and raw ``fields``.

    Lines are numbered consecutively across all files in path order. LF, CRLF and CR line endings are supported,
    and blank lines between rows are skipped. An unclosed quote raises ``MalformedInputError``.
    """
    lines_df = checkpoint_as_table(_lines(spark, paths))
    summaries = lines_df.groupBy(*_RANGE).agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.min(when(~col("is_blank"), col("id"))).alias("first_filled"),
        bool_or("opens").alias("opens"),
        bool_and("stays_open").alias("stays_open"),
    )
    summaries = sorted(collect_summary(summaries, "byte ranges of one CSV table"))
    ranges = _scan_ranges(
        summaries,
        _find_last_row_ends(
            lines_df, [summary for summary in summaries if summary.opens]
        ),
    )
    position_ddl = "first long, shift long, row_start long"
    state_ddl = "starts_open boolean, is_tangled boolean"
    schema = f"{_RANGE_TYPES}, {position_ddl}, {state_ddl}, head long"
    lines_df = lines_df.join(
        broadcast_if_small(create_summary_df(spark, ranges, schema)), _RANGE
    )
    records_df = lines_df.withColumn("line", col("id") + col("shift"))
    if any(summary.opens for summary in summaries):
        records_df = _merge_multiline_rows(records_df)

    text = rtrim("text", lit("\r\n"))
    quote_aware_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(col("text").contains('"'), quote_aware_fields).otherwise(
        split(text, ",")
    )
    records_df = records_df.filter(~col("is_blank")).withColumn("fields", fields)
    is_header = col("line") == col("head")
    headers_df = records_df.filter(is_header).select(
        "head", transform("fields", field_value)
    )
    lines_by_header = defaultdict(list)
    for header_line, names in sorted(
        collect_summary(headers_df, "CSV files of one table")
    ):
        lines_by_header[tuple(name or "" for name in names)].append(header_line)
    data_df = records_df.filter(~is_header)
    return {
        header: data_df.filter(col("head").isin(header_lines)).select("line", "fields")
        for header, header_lines in lines_by_header.items()
    }


def field_value(field: Column) -> Column:
    """Unquote a raw field. An unquoted empty field becomes null, and a quoted one becomes an empty string."""
    quoted_content, trailing_text = (
        regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), trailing_text)
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its terminator, and flag whether it ends inside quotes for both starting quote states."""
    raw_df = spark.read.text(
        [*map(escape_glob, paths)], lineSep="\n", recursiveFileLookup=True
    )
    terminated_line = concat("value", lit("\n"))
    text = col("text")
    split_lines = when(
        col("value").rlike(r"\r(?!\z)"), split(terminated_line, r"(?<=\r)(?!\n)")
    ).otherwise(array(terminated_line))
    lines_df = raw_df.select(
        "_metadata.file_path", "_metadata.file_block_start", explode(split_lines)
    )
    return (
        lines_df.toDF("file", "offset", "text")
        .withColumns(
            {
                "id": monotonically_increasing_id(),
                "is_blank": text.rlike(r"\A[ \t\r\n]*+\z"),
                "opens": text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN),
                "stays_open": ~text.contains('"')
                | concat(lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN),
            }
        )
        .withColumn("run", call_function("div", "id", lit(RANGE_LINES)))
    )


def _row_end_id(starts_open: Column) -> Column:
    """Return the line's id if it ends a row, else null. Each line preserves, toggles or overwrites the quote state."""
    running_window = Window.partitionBy("first").orderBy("id")
    opens = col("opens")
    stays_open = col("stays_open")
    is_toggled = count_if(opens & ~stays_open).over(running_window) % 2 == 1
    last_set_state = last(
        when(opens == stays_open, opens != is_toggled), ignorenulls=True
    ).over(running_window)
    return when(coalesce(last_set_state, starts_open) == is_toggled, col("id"))


def _find_last_row_ends(lines_df: DataFrame, summaries: list[Row]) -> dict[int, tuple]:
    """Find the id of each given range's last row-ending line, for a start outside quotes and a start inside them."""
    if not summaries:
        return {}
    ranges_df = create_summary_df(
        lines_df.sparkSession,
        [summary[:4] for summary in summaries],
        f"{_RANGE_TYPES}, first long",
    )
    row_end_columns = {
        "outside": _row_end_id(lit(False)),
        "inside": _row_end_id(lit(True)),
    }
    last_ends_df = (
        lines_df.join(broadcast_if_small(ranges_df), _RANGE)
        .withColumns(row_end_columns)
        .groupBy("first")
        .agg(*map(F.max, row_end_columns))
    )
    return {
        row[0]: row[1:]
        for row in collect_summary(last_ends_df, "byte ranges of one CSV table")
    }


def _scan_ranges(
    summaries: list[Row], last_row_ends: dict[tuple, tuple]
) -> list[tuple]:
    """Run a prefix scan to resolve each range's line offset, starting row, quote state and header line."""
    ranges, line_number = [], 0
    for file, file_summaries in groupby(summaries, lambda summary: summary.file):
        row_start, header_line = line_number, None
        for range_summary in file_summaries:
            line_offset = line_number - range_summary.first
            starts_open = row_start < line_number
            if header_line is None and range_summary.first_filled is not None:
                header_line = range_summary.first_filled + line_offset
            ranges.append(
                (
                    *range_summary[:4],
                    line_offset,
                    row_start,
                    starts_open,
                    starts_open or range_summary.opens,
                    header_line,
                )
            )
            last_end = last_row_ends.get(
                range_summary.first,
                (
                    range_summary.last,
                    None if range_summary.stays_open else range_summary.last,
                ),
            )[starts_open]
            row_start = row_start if last_end is None else last_end + line_offset + 1
            line_number = range_summary.last + line_offset + 1
        if row_start < line_number:
            raise MalformedInputError(
                f"A quote in the last {line_number - row_start:,} lines of {file} is never closed"
            )
    return ranges


def _merge_multiline_rows(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline rows, first within each range and then for the few rows that span range boundaries."""
    preceding_window = (
        Window.partitionBy("first")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_start = coalesce(
        F.max("end").over(preceding_window) + col("shift") + 1, "row_start"
    )
    annotated_df = (
        lines_df.filter("is_tangled")
        .withColumn("end", _row_end_id(col("starts_open")))
        .withColumn("line", row_start)
    )

    def build_concat_aggs(order_column: str) -> list[Column]:
        text = concat_ws(
            "", sort_array(collect_list(struct(order_column, "text")))["text"]
        )
        return [bool_and("is_blank").alias("is_blank"), text.alias("text")]

    is_complete = bool_or(
        col("end").isNotNull() & (col("line") >= col("first") + col("shift"))
    )
    fragments_df = checkpoint_as_table(
        annotated_df.groupBy("line", "first", "head").agg(
            *build_concat_aggs("id"), is_complete.alias("is_whole")
        )
    )
    cross_range_df = checkpoint_as_table(
        fragments_df.filter(~col("is_whole"))
        .groupBy("line", "head")
        .agg(*build_concat_aggs("first"))
    )
    single_line_df = lines_df.filter(~col("is_tangled"))
    complete_df = fragments_df.filter("is_whole")
    return (
        single_line_df.select(*cross_range_df.columns)
        .union(complete_df.select(*cross_range_df.columns))
        .union(cross_range_df)
    )
