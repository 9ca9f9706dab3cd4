"""Tables with two writers: users edit the input files, and jobs commit versions."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct, to_json, xxhash64

from basinrank.jobs.inputs import Inputs
from basinrank.operators.lookup import broadcast_if_small
from basinrank.operators.ordering import with_position
from basinrank.plans.profiles import STORED
from basinrank.sources import files
from basinrank.sources.folder import Folder
from basinrank.sources.readers import EditableTable
from basinrank.sources.scratch import pin, checkpoint_as_table
from basinrank.sources.tables import Table
from basinrank.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class StoredTable:
    """A per-run view of a versioned table merged with its user-editable input.

    Every run re-reads the input and diffs it against the previous run's snapshot. Symbols whose rows were
    inserted, updated or deleted since then take their rows from the input. All other symbols keep their saved rows.

    ``normalize`` converts input rows to the saved schema and marks their origin as stored. Undeclared columns of a
    CSV input are passed to it as ``other_columns``.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: Folder,
        table: Table,
        normalize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.name = table.name
        self.versions = output.versioned(table.name)
        self.source = EditableTable.read(
            inputs.spark, inputs.locate(table, writing_to=output), table
        )
        self._input = normalize(self.source.rows)
        # Only needed once a job has overridden the input; until then, saved rows of stored origin are the snapshot.
        self._seen = VersionedTable(
            inputs.spark, files.join(self.versions.path, "_seen")
        )
        self.is_saved = False

    def read(self) -> DataFrame:
        """Return the saved table with input edits applied, without writing anything."""
        if not self.versions.exists():
            return self._input
        saved_df = self.versions.read()
        if self.is_saved or self._edited.isEmpty():
            return saved_df
        edited_symbols = broadcast_if_small(self._edited)
        join_condition = col("symbol").eqNullSafe(col("edited"))
        edited_df = self._compared_input.join(
            edited_symbols, join_condition, "left_semi"
        )
        return edited_df.unionByName(
            saved_df.join(edited_symbols, join_condition, "left_anti"),
            allowMissingColumns=True,
        )

    def resume(self) -> DataFrame:
        """Like ``read``, but commit the table first if the saved version is missing or out of date."""
        if not self.is_saved and not (
            self.versions.exists() and self._edited.isEmpty()
        ):
            self.versions.replace(self.read())
            if self._seen.exists():
                self._seen.replace(_row_fingerprints(self._compared_input))
        self.is_saved = True
        return self.versions.read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which take precedence over the input until it is next edited."""
        self.versions.replace(rows)
        self._seen.replace(_row_fingerprints(self._input))
        self.is_saved = True

    def append_in_batches(
        self, new_rows: DataFrame, symbols_per_batch: int
    ) -> DataFrame:
        """Append ``new_rows`` (one row per symbol) and return the full table.

        Each batch is committed separately, so progress survives an interruption.
        """
        row_count = self.resume().count()
        for batch, batch_size in _split_into_batches(pin(new_rows), symbols_per_batch):
            self.versions.append(batch)
            row_count += batch_size
            log.info(
                "Added %d rows to %s, which now has %d",
                batch_size,
                self.versions.path,
                row_count,
            )
        return self.versions.read()

    @cached_property
    def _compared_input(self) -> DataFrame:
        """The input, checkpointed so that detecting and applying edits parse and normalize it only once."""
        return checkpoint_as_table(self._input)

    @cached_property
    def _edited(self) -> DataFrame:
        stored_df = self.versions.read().filter(col("origin") == STORED)
        previous_fingerprints = (
            self._seen.read() if self._seen.exists() else _row_fingerprints(stored_df)
        )
        fingerprint_counts = (
            _row_fingerprints(self._compared_input)
            .unionByName(previous_fingerprints)
            .groupBy("symbol", "fingerprint")
            .count()
        )
        return pin(
            fingerprint_counts.filter(col("count") == 1)
            .select(col("symbol").alias("edited"))
            .distinct()
        )


def _row_fingerprints(rows: DataFrame) -> DataFrame:
    return rows.select("symbol", xxhash64(to_json(struct("*"))).alias("fingerprint"))


def _split_into_batches(
    rows: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, int]]:
    row_count = rows.count()
    if 0 < row_count <= batch_size:
        yield rows, row_count
    elif row_count:
        batch_col = floor((col("position") - 1) / batch_size).alias("batch")
        batched_df = checkpoint_as_table(
            with_position(rows, ["symbol"]).select(*rows.columns, batch_col), "batch"
        )
        for batch_id in range(math.ceil(row_count / batch_size)):
            yield batched_df.filter(col("batch") == batch_id).drop("batch"), min(
                batch_size, row_count - batch_id * batch_size
            )
