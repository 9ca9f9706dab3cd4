"""Jobs that build and refresh the financial ratios table from landed vendor records.

The load jobs share one table, ``fundamentals.versions``, and pick up edits made to the input since the last run.
Timestamps are ISO 8601 strings, in UTC unless they specify a zone. If ``fetched_before`` is set, records fetched
at or after that time are ignored.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.jobs.stored import StoredTable
from basinrank.operators.keyed import anti_join
from basinrank.operators.lookup import prefilter_by_keys
from basinrank.plans import fundamentals, vendor
from basinrank.plans.profiles import STORED, mark_as_added
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources.folder import Folder
from basinrank.sources.scratch import pin
from basinrank.sources.tables import FUNDAMENTALS, VENDOR_RECORDS


def extract_fundamentals(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the three ratios from each vendor record as numbers, dropping failed and duplicate records."""
    return vendor.ratio_records(
        Inputs(spark, input_dir, settings).read(VENDOR_RECORDS)
    ).distinct()


def fundamentals_full_load(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    fetched_before: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the table from scratch using the earliest valid record for each investable symbol.

    The result overwrites the saved table for all downstream jobs, even if it is empty. Also writes ``fundamentals.csv``.
    """
    inputs = Inputs(spark, input_dir, settings)
    output = Folder.for_output(spark, output_dir)
    earliest_df = fundamentals.get_earliest_ratios(
        _read_vendor_records(inputs, fetched_before)
    )
    fundamentals_df = output.write_csv(
        FUNDAMENTALS.name,
        earliest_df.join(inputs.investable_symbols, "symbol", "left_semi"),
    )
    _open_stored_table(inputs, output).replace(_mark_as_stored(fundamentals_df))
    return fundamentals_df


def fundamentals_resume(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    fetched_before: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert the latest valid record for each missing investable symbol, without refreshing existing rows.

    Commits to ``fundamentals.versions`` after each batch and resumes from there when rerun with the
    same ``output_dir``. Returns the full table.
    """
    inputs = Inputs(spark, input_dir, settings)
    investable_df = inputs.investable_symbols
    records_df = _read_vendor_records(inputs, fetched_before)
    table = _open_stored_table(inputs, Folder.for_output(spark, output_dir))
    existing_df = table.resume()
    # Parsing dominates the cost, so prefilter the vendor records to the missing symbols.
    missing_df = pin(anti_join(investable_df, existing_df))
    latest_df = fundamentals.get_latest_ratios(
        prefilter_by_keys(records_df, missing_df, "symbol")
    ).drop("seq")
    inserts_df = mark_as_added(
        latest_df.join(missing_df, "symbol", "left_semi"), existing_df
    )
    return table.append_in_batches(inserts_df, settings.symbols_per_batch)


def fundamentals_rebuild_cycle(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    rebuild_time: str = "2025-06-01T00:00Z",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load incrementally up to ``rebuild_time``, run a full load as of that time, then resume with all records.

    Returns a snapshot of the table as downstream jobs would read it after each ``run``, showing which rows a
    rebuild drops or changes.
    """
    output = Folder.for_output(spark, output_dir)
    snapshots = []
    runs = [
        (fundamentals_resume, rebuild_time),
        (fundamentals_full_load, rebuild_time),
        (fundamentals_resume, None),
    ]
    for run_number, (load_job, fetched_before) in enumerate(runs, start=1):
        load_job(
            spark,
            input_dir,
            output.path,
            fetched_before=fetched_before,
            settings=settings,
        )
        snapshot_df = Inputs(spark, output.path, settings).fundamentals
        snapshots.append(
            snapshot_df.select(lit(run_number).cast("long").alias("run"), "*")
        )
    return reduce(DataFrame.unionByName, snapshots)


def fundamentals_upsert(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest valid record for each symbol and report the action taken for each row.

    Saves the merged table as a new version in ``fundamentals.versions``, so a failed write leaves the
    previous version readable.
    """
    inputs = Inputs(spark, input_dir, settings)
    table = _open_stored_table(inputs, Folder.for_output(spark, output_dir))
    merged_df = pin(
        fundamentals.upsert(
            table.read(), fundamentals.get_latest_ratios(inputs.read(VENDOR_RECORDS))
        )
    )
    table.replace(_mark_as_stored(merged_df))
    return merged_df


def sector_factor_scores(
    spark: SparkSession, input_dir: InputDir, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each company's value and profitability factor scores, relative to the market and to its sector."""
    inputs = Inputs(spark, input_dir, settings)
    return fundamentals.compute_factor_scores(inputs.fundamentals, inputs.profiles)


def _read_vendor_records(inputs: Inputs, fetched_before: str | None) -> DataFrame:
    records_df = inputs.read(VENDOR_RECORDS)
    if fetched_before is None:
        return records_df
    cutoff = datetime.fromisoformat(fetched_before)
    return records_df.filter(
        col("fetched_at") < cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
    )


def _open_stored_table(inputs: Inputs, output: Folder) -> StoredTable:
    return StoredTable(
        inputs, output, FUNDAMENTALS, lambda df: _mark_as_stored(fundamentals.clean(df))
    )


def _mark_as_stored(df: DataFrame) -> DataFrame:
    return df.select(*FUNDAMENTALS.columns, lit(STORED).alias("origin"))
