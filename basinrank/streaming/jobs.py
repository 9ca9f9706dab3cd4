"""Streaming jobs that incrementally maintain a table.

Each job reads the files of one input table, writes the keys changed by each micro-batch to ``output_dir``, stops
once it has caught up, and returns the table. A rerun with the same ``output_dir`` processes only newly
arrived files. With ``poll_interval``, such as ``"5 minutes"``, the job runs continuously. Late records are
never dropped, and the result does not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.plans import exposure, tails, vendor
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.merging import MergeRule
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.tables import DAILY_PRICES, SITES, VENDOR_RECORDS
from basinrank.sources.versioned import DELETED_COLUMN
from basinrank.streaming.closes import LiveCloses
from basinrank.streaming.feeds import open_file_feed
from basinrank.streaming.upkeep import BatchMergeSpec, maintain_table


def stream_profiles(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    poll_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``live_profiles``: the stored profiles, plus the first usable vendor response for every other symbol."""
    inputs = Inputs(spark, input_dir, settings)
    table = Folder.for_output(spark, output_dir).versioned("live_profiles")
    feed = open_file_feed(inputs, VENDOR_RECORDS, table).through(vendor.profile_records)
    feed = feed.through(lambda df: df.withColumnRenamed("seq", "record_seq"))
    stored_df = inputs.profiles.select("symbol", "sector", "country").withColumns(
        {"feed": lit(None).cast("string"), "record_seq": lit(None).cast("long")}
    )
    # Stored profiles have a null ``record_seq``, which sorts first, so they are never overwritten.
    return maintain_table(
        table,
        stored_df,
        feed,
        BatchMergeSpec(["symbol"], MergeRule("lowest", "record_seq")),
        poll_interval,
    )


def stream_fundamentals(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    poll_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``live_fundamentals``: each symbol's latest valid vendor record, falling back to its stored ratios."""
    inputs = Inputs(spark, input_dir, settings)
    table = Folder.for_output(spark, output_dir).versioned("live_fundamentals")
    feed = open_file_feed(inputs, VENDOR_RECORDS, table).through(vendor.ratio_records)
    stored_df = inputs.fundamentals.withColumn("seq", lit(None).cast("long"))
    # Stored rows have a null ``seq``, which sorts first, so any vendor record overwrites them.
    return maintain_table(
        table,
        stored_df,
        feed,
        BatchMergeSpec(["symbol"], MergeRule("highest", "seq")),
        poll_interval,
    )


def stream_return_anchors(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    poll_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``live_return_anchors``: each vendor symbol's latest forward return up to ``settings.as_of``.

    A late or restated close can change any return of its symbol, so closing prices are stored too. Each micro-batch
    reads only a bounded tail of prices per symbol, as does a run with a later ``as_of``. A symbol's full history is
    read only when a restatement leaves its tail without a return.
    """
    inputs = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    as_of = settings.as_of
    price_rules = settings.prices
    table = output.versioned(
        "live_return_anchors",
        label=f"{price_rules.horizon_rows}_{as_of}_{price_rules.history_years}",
    )
    feed = open_file_feed(inputs, DAILY_PRICES, table)
    closes = LiveCloses(output, as_of, price_rules.horizon_rows)

    def compute_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        updated_tails_df = closes.add(batch_df, batch_id)
        anchors_df = updated_tails_df.select("vendor_symbol").join(
            tails.anchors(updated_tails_df, as_of, price_rules), "vendor_symbol", "left"
        )
        return anchors_df.withColumn(DELETED_COLUMN, col("ret_fwd_12m").isNull())

    current_df = tails.anchors(closes.tails.read(), as_of, price_rules)
    if table.exists() and table.saved_label() != table.label:
        table.revise(current_df)
    return maintain_table(
        table,
        current_df,
        feed,
        BatchMergeSpec(["vendor_symbol"], changes=compute_changes),
        poll_interval,
    )


def stream_site_exposure(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    poll_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``live_site_exposure``: each owner's weighted water stress. Streaming state is four sums per owner."""
    inputs = Inputs(spark, input_dir, settings)
    table = Folder.for_output(spark, output_dir).versioned("live_site_exposure")
    feed = (
        open_file_feed(inputs, SITES, table)
        .through(inputs.stress_of)
        .through(exposure.owner_exposure)
    )
    return maintain_table(
        table,
        create_summary_df(spark, [], feed.rows.schema),
        feed,
        BatchMergeSpec(["symbol"]),
        poll_interval,
    )


def stream_feed_health(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    poll_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain ``live_feed_health``: counts of all records, failures and records with a profile, per feed and UTC day.

    Redelivered records are deduplicated however late they arrive, so the streaming state holds one entry per
    record. State is stored on disk in RocksDB unless the session configures another state store.
    """
    table = Folder.for_output(spark, output_dir).versioned("live_feed_health")
    feed = open_file_feed(
        Inputs(spark, input_dir, settings), VENDOR_RECORDS, table
    ).through(_compute_count_increments)
    merge_spec = BatchMergeSpec(["feed", "fetch_date"], MergeRule("sum"))
    return maintain_table(
        table,
        create_summary_df(spark, [], feed.rows.schema),
        feed,
        merge_spec,
        poll_interval,
    )


def _compute_count_increments(records: DataFrame) -> DataFrame:
    """Return each new record's increments to the counts for its feed and day."""
    outcomes_df = _deduplicate_stream(vendor.classify_records(records))
    count_flags = {
        "n_records": lit(True),
        "n_failed": col("failed"),
        "n_with_profile": col("has_profile"),
    }
    return outcomes_df.select(
        "feed",
        "fetch_date",
        *(flag.cast("long").alias(name) for name, flag in count_flags.items()),
    )


def _deduplicate_stream(records: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a record to one task, whereas an aggregation combines them
    map-side. ``current_timestamp`` returns the batch timestamp, which stays the same on replay.
    """
    timestamped_df = records.withColumn("batch_time", current_timestamp())
    distinct_df = timestamped_df.groupBy(*records.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return distinct_df.filter("is_new").select(*records.columns)
