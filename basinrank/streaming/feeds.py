"""Read the files of an input table as a streaming DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from basinrank.jobs.inputs import Inputs
from basinrank.sources import files
from basinrank.sources.readers import read_csv
from basinrank.sources.scratch import scratch_scope
from basinrank.sources.tables import Table
from basinrank.sources.versioned import VersionedTable

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PARSED = "_PARSED"
# Rows without a ``seq`` use their line number, so each micro-batch reserves a range of this size.
_LINES_PER_BATCH = 2**36


class Feed(NamedTuple):
    """A streaming DataFrame (``rows``) and the optional ingestion query (``intake``) that must run to populate it."""

    rows: DataFrame
    intake: DataStreamWriter | None = None

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> Feed:
        """Return a new feed with ``transform`` applied to its rows."""
        return Feed(transform(self.rows), self.intake)


def open_file_feed(inputs: Inputs, source: Table, target: VersionedTable) -> Feed:
    """Stream the files of ``source``, ``settings.files_per_batch`` at a time, for the query that maintains ``target``.

    Spark's built-in parser reads a multiline CSV file in a single task. To avoid that, a separate ingestion query
    streams only the CSV file paths, parses the files in parallel exactly as batch jobs do, and writes the rows as
    Parquet under the target's directory.
    """
    path = inputs.locate(source.as_required(), landed=True)
    if not path.endswith(".csv"):
        return Feed(_read_file_stream(inputs, path, path.rsplit(".", 1)[1], source.ddl))
    folder = files.join(target.path, "_intake")
    if target.latest_version() > 0 and not files.exists(inputs.spark, folder):
        raise RuntimeError(
            f"{target.path} has no record of the CSV files that it has taken, so it must be rebuilt"
        )
    files.make_folder(inputs.spark, files.join(folder, "rows"))
    paths_df = _read_file_stream(
        inputs, path, "binaryFile", _BINARY_FILE_SCHEMA
    ).select("path")
    ingest_writer = paths_df.writeStream.foreachBatch(
        partial(_land_as_parquet, source, folder)
    )
    landed_df = _read_file_stream(
        inputs, files.join(folder, "rows"), "parquet", source.ddl
    )
    return Feed(
        landed_df,
        ingest_writer.option("checkpointLocation", files.join(folder, "stream")),
    )


def _read_file_stream(
    inputs: Inputs, path: str, file_format: str, schema: str
) -> DataFrame:
    parent_dir, name = path.rsplit("/", 1)
    reader = inputs.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", inputs.settings.files_per_batch
    )
    # By default Spark skips files more than a week older than the newest one, but late files must still be processed.
    reader = reader.format(file_format).option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, so pass a single file as a glob.
    return reader.load(
        files.join(parent_dir, f"{{{name}}}")
        if files.is_file(inputs.spark, path)
        else path
    )


def _land_as_parquet(source: Table, folder: str, names: DataFrame, number: int) -> None:
    """Convert a micro-batch of CSV files to Parquet exactly once.

    Part files leave staging only after all are written, and a replayed batch moves any that remain.
    """
    spark = names.sparkSession
    staging_dir = files.join(folder, "staged", f"{number:08d}")
    if not files.exists(spark, files.join(staging_dir, _PARSED)):
        paths = sorted(path for (path,) in names.collect())
        with scratch_scope(spark):
            read_csv(
                spark, paths, source, first_line=number * _LINES_PER_BATCH
            ).write.mode("overwrite").parquet(staging_dir)
        files.touch(spark, files.join(staging_dir, _PARSED))
    for part_path in files.glob(spark, staging_dir, "part-*"):
        dest_path = files.join(
            folder, "rows", f"{number:08d}-{part_path.rsplit('/', 1)[1]}"
        )
        # Object stores rename by copying, so an interrupted run can leave a part file in both locations.
        if not files.exists(spark, dest_path):
            files.rename(spark, part_path, dest_path)
