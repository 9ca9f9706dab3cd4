"""Shared utilities for fitting tree models."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RAW_SCORE = "ml_score_raw"
CONCURRENT_FITS = 8

# Features have ten decimal places. Offsetting thresholds by a quarter of that resolution keeps them clear of
# feature values and their rounding errors.
_THRESHOLD_MARGIN = 2.5e-11

Result = TypeVar("Result")
# NumPy arrays and Spark columns go through the same arithmetic, so local and distributed results are identical.
Numbers = TypeVar("Numbers")


def midpoint(low: Numbers, high: Numbers) -> Numbers:
    """Return a split threshold between adjacent values. It can round up to ``high`` only if no float lies between."""
    return low / 2 + high / 2 + _THRESHOLD_MARGIN


def thresholds_between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return split thresholds that satisfy ``low <= threshold < high``."""
    return np.where(midpoint(low, high) < high, midpoint(low, high), low)


def as_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], max_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks of total size at most ``max_size``. An oversized item gets its own chunk."""
    chunk, chunk_size = [], 0
    for item in items:
        if chunk and chunk_size + size_fn(item) > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += size_fn(item)
    if chunk:
        yield chunk


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of long-running tasks needed to keep every core in the cluster busy."""
    return 2 * spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the tasks' Spark jobs concurrently in a thread pool, raising if any task fails.

    A single fit leaves the cluster idle between jobs, so several concurrent fits take little longer than one.
    """
    pool = ThreadPoolExecutor(CONCURRENT_FITS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
