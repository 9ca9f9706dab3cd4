"""Helpers for applying Arrow batch functions to DataFrames."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basinrank.llm.arrays import slices_by_size, run_offsets

BATCH_BYTES = 2**20
# Per-row overhead added to the text size, which also caps the number of rows in a batch.
ROW_BYTES = 1100

Batches = Iterator[pa.RecordBatch]
# Consumes all batches of a task and yields batches of output columns.
Kernel = Callable[[Batches], Iterable[Sequence]]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with nulls replaced by empty values."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` value for each key.

    Uniqueness is checked on the key column first, so full rows are only shuffled if there are duplicates.
    """
    rows = rows.where(col(key).isNotNull())
    if rows.groupBy(key).agg(count("*").alias("rows")).where(col("rows") > 1).isEmpty():
        return rows
    packed_rows = rows.select(key, content_col, struct("*").alias("row"))
    return (
        packed_rows.groupBy(key)
        .agg(max_by("row", struct(content_col, to_json("row"))).alias("row"))
        .select("row.*")
    )


def map_batches(rows: DataFrame, kernel: Kernel, schema: str | StructType) -> DataFrame:
    """Apply ``kernel`` to each partition. If there is a binary ``text`` column, batches are split by its byte size."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in kernel(_split_batches_by_bytes(batches)):
            yield pa.record_batch(list(columns), arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def with_text_batch_columns(
    docs: DataFrame, kernel: Kernel, schema: str, **inputs: Column
) -> DataFrame:
    """Call ``with_batch_columns``, passing the kernel ``text`` as bytes in addition to ``inputs``."""
    return with_batch_columns(docs, kernel, schema, text=text_bytes(), **inputs)


def with_batch_columns(
    rows: DataFrame, kernel: Kernel, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same names. The other columns stay in the JVM.

    ``kernel`` receives ``inputs`` and must yield one output row per input row, in the same order.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def annotation(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(
            _split_batches_by_bytes(map(pa.RecordBatch.from_struct_array, structs))
        ):
            yield pa.record_batch(list(columns), arrow_schema).to_struct_array()
        _release_unused_memory()

    temp_col = unique_column_name(rows, "annotation")
    input_struct = struct(*(column.alias(alias) for alias, column in inputs.items()))
    # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    annotated = rows.withColumn(temp_col, annotation.asNondeterministic()(input_struct))
    return (
        annotated.drop(*spark_schema.names).select("*", f"{temp_col}.*").drop(temp_col)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``kernel``, which returns NumPy columns, to each group. Groups must have bounded size and integer keys.

    Unlike with ``applyInArrow``, many small groups share one Arrow batch.
    """

    def process_groups(batches: Batches) -> Iterator[Sequence]:
        pending_group = None
        for batch in batches:
            table = (
                pa.table(batch)
                if pending_group is None
                else pa.concat_tables([pending_group, pa.table(batch)])
            )
            table = table.combine_chunks()
            group_starts = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
            pending_group = table[group_starts[-1] :]
            if results := [
                kernel(table[start:stop])
                for start, stop in zip(group_starts, group_starts[1:])
            ]:
                yield [np.concatenate(column) for column in zip(*results)]
        if pending_group is not None:
            yield kernel(pending_group)

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since workers outlive their tasks and several kinds can be idle at once."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _split_batches_by_bytes(batches: Batches) -> Batches:
    for batch in batches:
        if "text" in batch.schema.names:
            row_sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + ROW_BYTES
            )
            yield from (
                batch[row_slice] for row_slice in slices_by_size(row_sizes, BATCH_BYTES)
            )
        elif batch.num_rows:
            yield batch
