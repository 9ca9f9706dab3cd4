"""Jobs that backfill analyst-edited CSV files and rescore the universe from them.

The files are ``company_profiles.csv`` and ``sites.csv`` in ``output_dir`` and need not exist on the first run. Edit
them and rerun: each run reloads them, appends new rows and writes them back. All columns keep their original headers,
so analysts can add custom columns. Previous files are archived in ``<name>.versions/_edited``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basinrank.jobs.inputs import InputDir, Inputs
from basinrank.jobs.profiles import MasterData
from basinrank.jobs.stored import StoredTable
from basinrank.plans import scoring
from basinrank.plans.profiles import STORED
from basinrank.settings import DEFAULTS, Settings
from basinrank.sources import files
from basinrank.sources.folder import Folder
from basinrank.sources.readers import OTHER_COLUMNS, EditableTable
from basinrank.sources.scratch import pin
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.tables import COMPANY_PROFILES, EXPOSURE_FEATURES, SITES
from basinrank.sources.writers import write_csv

_EDITABLE_TABLES = {"profiles": COMPANY_PROFILES, "sites": SITES}
_DRAFT, _COMPLETE = "_draft", "_COMPLETE"


def rescore(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the analyst-edited profile and site files from vendor data, then rank the universe from them.

    Applies the ``populate_profiles`` update to the files in ``output_dir`` and writes ``exposure_features.parquet``.
    Returns each company's exposure, site count, rule-based score and rank.
    """
    output = Folder(spark, output_dir)
    _update_files(input_dir, output, settings, MasterData.fill)
    data = _build_inputs(input_dir, output, settings)
    owner_exposure = pin(data.owner_exposure)
    features_df = output.write_parquet(
        EXPOSURE_FEATURES.name, data.exposure_of(data.profiles, owner_exposure)
    )
    with_site_counts = features_df.join(
        owner_exposure.select("symbol", "n_sites"), "symbol", "left"
    ).fillna(0, ["n_sites"])
    return with_site_counts.join(
        scoring.with_overall_rank(data.scores.select("symbol", "overall_score")),
        "symbol",
    )


def refresh_files(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the analyst-edited profile and site files from both vendor feeds, preserving custom columns.

    Applies the ``populate_profiles`` update to the files in ``output_dir``, then the ``populate_profiles_quota``
    update to the saved result. Returns the union of both final files, tagged by ``file_kind``. ``other_columns``
    maps each lowercased custom header to its string value; vendor-added rows have no custom values.
    """
    output = Folder(spark, output_dir)
    for update_fn in (MasterData.fill, MasterData.spend_quota):
        _update_files(input_dir, output, settings, update_fn)
    combined_df = create_summary_df(
        spark, [], f"file_kind string, {OTHER_COLUMNS} map<string, string>"
    )
    for file_kind, table in _EDITABLE_TABLES.items():
        saved_df = EditableTable.read(
            spark, output.location(f"{table.name}.csv"), table
        ).rows.drop("seq")
        combined_df = combined_df.unionByName(
            saved_df.withColumn("file_kind", lit(file_kind)), allowMissingColumns=True
        )
    return combined_df


def _build_inputs(input_dir: InputDir, output: Folder, settings: Settings) -> Inputs:
    return Inputs(
        output.spark,
        input_dir,
        settings,
        {table.name: output for table in _EDITABLE_TABLES.values()},
    )


def _update_files(
    input_dir: InputDir, output: Folder, settings: Settings, update_fn: Callable
) -> None:
    """Load the master data from the CSV files, apply ``update_fn``, and export each saved table back to CSV."""
    for table in _EDITABLE_TABLES.values():
        _publish_draft(output, table.name)
    master_data = MasterData(_build_inputs(input_dir, output, settings), output)
    update_fn(master_data)
    for table in (master_data.profiles, master_data.sites):
        if table.is_saved:
            _export_table_to_csv(output, table)


def _export_table_to_csv(output: Folder, table: StoredTable) -> None:
    """Archive the existing CSV file, replace it with the saved table, and set every row's origin to ``STORED``."""
    spark = output.spark
    versions = table.versions
    path = output.location(f"{table.name}.csv")
    df = versions.read()
    write_csv(
        table.source.under_own_headers(df.drop("origin")),
        files.join(versions.path, _DRAFT),
    )
    files.touch(spark, files.join(versions.path, _DRAFT, _COMPLETE))
    if files.exists(spark, path):
        archive_path = files.join(
            versions.path,
            "_edited",
            files.unique_name(f"{versions.latest_version():08d}"),
        )
        files.rename(spark, path, archive_path)
    _publish_draft(output, table.name)
    versions.replace(df.withColumn("origin", lit(STORED)))


def _publish_draft(output: Folder, name: str) -> None:
    """Move a completed draft to its CSV path if no file exists there. Also recovers a run interrupted before the move."""
    draft_path = files.join(output.versioned(name).path, _DRAFT)
    target_path = output.location(f"{name}.csv")
    if files.exists(
        output.spark, files.join(draft_path, _COMPLETE)
    ) and not files.exists(output.spark, target_path):
        files.rename(output.spark, draft_path, target_path)
