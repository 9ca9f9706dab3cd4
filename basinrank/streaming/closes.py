"""State that the return anchors stream persists between micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from basinrank.operators.keyed import distinct_keys
from basinrank.operators.lookup import join_sparse, prefilter_by_keys
from basinrank.plans import prices, tails
from basinrank.sources.buckets import BucketedTable
from basinrank.sources.folder import Folder
from basinrank.sources.scratch import checkpoint_as_table
from basinrank.sources.tables import DAILY_PRICES
from basinrank.streaming.upkeep import save_changes

KEY_COLUMN = "vendor_symbol"

_READ_SETTING = "spark.sql.files.maxPartitionBytes"
_READ_BYTES = "24m"


class LiveCloses:
    """Stores all ingested closes in ``live_closes``, bucketed by symbol, and each symbol's latest in ``live_tails``.

    Initialisation updates the tails to ``as_of``. They are rebuilt from the full history only if none are stored,
    the date moves backwards or the horizon changes.
    """

    def __init__(self, output: Folder, as_of: date, horizon_rows: int) -> None:
        self._terms = (as_of, horizon_rows)
        self._history = BucketedTable(
            output.versioned("live_closes"), KEY_COLUMN, DAILY_PRICES.ddl
        )
        self.tails = output.versioned("live_tails", label=f"{horizon_rows}_{as_of}")
        saved_label = self.tails.saved_label() or ""
        if (
            not saved_label.startswith(f"{horizon_rows}_")
            or saved_label > self.tails.label
        ):
            self.tails.replace(tails.build_tails(self._history.read(), *self._terms))
        elif saved_label < self.tails.label:
            self.tails.replace(
                tails.advance_tails(self.tails.read(), *self._terms).drop(
                    "needs_history"
                )
            )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a micro-batch and return the updated tails for its symbols. Replaying a batch is idempotent."""
        existing_tails_df = prefilter_by_keys(
            self.tails.read(), distinct_keys(batch_df, KEY_COLUMN), KEY_COLUMN
        )
        updated_tails_df = checkpoint_as_table(
            tails.extend_tails(existing_tails_df, batch_df, *self._terms)
        )
        if self._history.versions.latest_version() < batch_id:
            with _limit_read_partition_size(updated_tails_df.sparkSession):
                self._history.append(
                    updated_tails_df.select(KEY_COLUMN, inline("arrived")),
                    prices.last_fetched,
                )
        rebuild_keys_df = updated_tails_df.filter("needs_history").select(KEY_COLUMN)
        updated_tails_df = updated_tails_df.filter(~col("needs_history")).drop(
            "needs_history", "arrived"
        )
        if buckets := self._history.buckets_of(rebuild_keys_df):
            history_df = join_sparse(
                self._history.read(buckets), rebuild_keys_df, [KEY_COLUMN]
            )
            updated_tails_df = updated_tails_df.unionByName(
                checkpoint_as_table(tails.build_tails(history_df, *self._terms))
            )
        save_changes(self.tails, updated_tails_df, [KEY_COLUMN])
        return updated_tails_df


@contextmanager
def _limit_read_partition_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input partition size to bound memory use.

    Closes take ten times their on-disk size in memory, and each task in a bucketed write sorts its entire input.
    """
    previous_value = spark.conf.get(_READ_SETTING)
    spark.conf.set(_READ_SETTING, _READ_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_READ_SETTING, previous_value)
