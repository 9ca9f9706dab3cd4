"""Merge each micro-batch of a stream into a versioned table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basinrank.session import RECOMMENDED_CONFIG, STATE_STORE_KEY
from basinrank.sources import files
from basinrank.sources.merging import MergeRule
from basinrank.sources.scratch import scratch_scope
from basinrank.sources.versioned import VersionedTable
from basinrank.streaming.feeds import Feed

_MONITOR_INTERVAL_SECONDS = 1

_start_lock = Lock()


class BatchMergeSpec(NamedTuple):
    """How to merge a micro-batch into a table on ``keys``, without reading the existing rows.

    ``changes`` maps the micro-batch and its ID to the rows to write. They are merged with existing rows of the same
    key according to ``rule``, or replace them if no rule is set.
    """

    keys: Sequence[str]
    rule: MergeRule | None = None
    changes: Callable[[DataFrame, int], DataFrame] = lambda batch_df, batch_id: batch_df


def maintain_table(
    table: VersionedTable,
    initial_df: DataFrame,
    feed: Feed,
    merge_spec: BatchMergeSpec,
    poll_interval: str | None = None,
) -> DataFrame:
    """Merge all available input into ``table`` and return it. With ``poll_interval``, run until stopped.

    Version 0 is ``initial_df``, and batch n writes version n + 1, which contains only the keys in that batch. Replay
    after a restart is idempotent: a batch whose version already exists changes nothing. The streaming checkpoint
    is stored inside the table's directory so that the two are always moved or restored together.
    """
    if not table.exists():
        table.replace(initial_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.latest_version()
        if version == batch_id:
            with scratch_scope(table.spark):
                save_changes(
                    table,
                    merge_spec.changes(batch_df, batch_id),
                    merge_spec.keys,
                    merge_spec.rule,
                )
        elif version == batch_id + 1:
            # A replayed batch must still be evaluated, because that is what commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{table.path} is at version {version}, which does not fit the stream's batch {batch_id}"
            )

    writer = feed.rows.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", files.join(table.path, "_stream"))
    _run_streams(
        table.spark, [feed.intake, writer] if feed.intake else [writer], poll_interval
    )
    return table.read()


def save_changes(
    table: VersionedTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    rule: MergeRule | None = None,
) -> None:
    """Merge the changes, compact the table if needed, and expire superseded versions written by this run."""
    table.merge(changes_df, keys, rule)
    table.compact()
    table.expire_own()


def _run_streams(
    spark: SparkSession, writers: Sequence[DataStreamWriter], poll_interval: str | None
) -> None:
    """Run each query to completion in order or, with ``poll_interval``, all concurrently until one stops or fails."""
    with ExitStack() as stack:
        active_queries = []
        for writer in writers:
            trigger = (
                {"processingTime": poll_interval}
                if poll_interval
                else {"availableNow": True}
            )
            query = _start_query(spark, writer.trigger(**trigger))
            stack.callback(query.stop)
            if poll_interval:
                active_queries.append(query)
            else:
                query.awaitTermination()
        while active_queries and not any(
            query.awaitTermination(_MONITOR_INTERVAL_SECONDS)
            for query in active_queries
        ):
            pass


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the recommended state store unless the session configures one.

    A query copies the session config when it starts, so the override can be unset immediately afterwards.
    """
    with _start_lock:
        if spark.conf.get(STATE_STORE_KEY, None):
            return writer.start()
        spark.conf.set(STATE_STORE_KEY, RECOMMENDED_CONFIG[STATE_STORE_KEY])
        try:
            return writer.start()
        finally:
            spark.conf.unset(STATE_STORE_KEY)
