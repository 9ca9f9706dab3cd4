"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from basinrank.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The path of each DataFrame checkpointed by this process, and the paths owned by the innermost scratch scope.
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_paths: ContextVar[set[str]] = ContextVar("scoped")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="basinrank-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), files.unique_name(prefix))


def pin(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint, unless it is already checkpointed.

    Multi-pass algorithms need this for correctness as well as speed: a floating-point sum can differ
    in its last digit when recomputed, and the passes would then disagree about ties and bounds.
    """
    if rows in _checkpoint_paths:
        return rows
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return _register_checkpoint(
        checkpointed_df,
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def checkpoint_as_table(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialise ``rows`` like ``pin``, but as a Parquet table.

    This enables partition pruning on ``partition_columns``. It also gives Spark accurate size statistics,
    whereas an RDD checkpoint inherits a size estimate that each join in a loop would square.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_columns) or None)
    return _register_checkpoint(spark.read.schema(rows.schema).parquet(path), path)


def pin_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``compute`` as a table and delete its intermediate checkpoints."""
    with scratch_scope(spark):
        result_df = checkpoint_as_table(compute())
        _scoped_paths.get().remove(_checkpoint_paths[result_df])
    return _register_checkpoint(result_df, _checkpoint_paths[result_df])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all checkpoints that this thread creates within the scope on exit, even after a failure."""
    paths: set[str] = set()
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            files.delete(spark, path)


def release_checkpoint(rows: DataFrame) -> None:
    """Delete the files of a checkpoint that will not be read again. Do nothing for any other DataFrame."""
    if path := _checkpoint_paths.pop(rows, None):
        files.delete(rows.sparkSession, path)


def _register_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    _checkpoint_paths[rows] = path
    _scoped_paths.get(set()).add(path)
    return rows
