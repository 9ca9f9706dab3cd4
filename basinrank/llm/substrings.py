"""Remove passages that occur in an earlier document, using super-k-mer partitioning (as in k-mer counting).

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same
minimiser. Consecutive windows that share one form a *run*, which is shuffled as a single string to the
minimiser's bucket. Sorting the windows in each bucket finds exact duplicates; hashes are used only for partitioning.

Minimisers are counted first, and text is shuffled only for those that occur in multiple documents. The distinct
runs of a skewed minimiser (too frequent for one bucket) get a second pass, with each window as its own minimiser.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    when,
)

from basinrank.llm.arrays import ragged_indices, run_offsets, rolling_reduce
from basinrank.llm.frames import (
    Batches,
    with_text_batch_columns,
    unique_column_name,
    deduplicate_by_key,
    map_batches,
    text_bytes,
)
from basinrank.llm.text import Words, windows
from basinrank.operators.lookup import join_sparse, join_skewed
from basinrank.sources.scratch import checkpoint_as_table

MAX_BUCKET_RUNS = 1024
_SORT_BUFFER_BYTES = 2**19
_REMEMBERED_BYTES = 2**24
_RUN_BYTES = 256
_ROWS_PER_BATCH = 4096
_RUNS_SCHEMA = (
    "bucket long, doc_id long, start long, n_words long, text binary, crowded boolean"
)


class _Run(NamedTuple):
    """A span of consecutive words in a document. A null ``text`` marks it as a duplicate to be removed."""

    bucket: int
    doc_id: int
    start: int
    n_words: int
    text: bytes | None = None
    crowded: bool = False

    def settled(self) -> _Run:
        """Return a copy marked as a duplicate, which no longer needs its text or its original bucket."""
        return _Run(self.doc_id, self.doc_id, self.start, self.n_words)


def find_repeated_spans(
    docs: DataFrame, window: int = 50, minimiser_words: int = 12
) -> DataFrame:
    """Return the spans (``doc_id``, ``start``, ``n_words``) that ``remove_repeated_passages`` removes. They may overlap."""
    return _find_repeated_spans(
        deduplicate_by_key(docs.select("doc_id", "text")), window, minimiser_words
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser_words: int = 12
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs in a document with a smaller id.

    Adds ``n_words`` (before removal) and ``n_removed``, overwriting existing columns with those names. Words are
    split on ASCII whitespace and compared exactly. Duplicates are detected on the original input. Repeats within one
    document and whitespace between retained words are preserved. ``minimiser_words`` affects only performance.

    A null text has no words and stays null; a very long text is shuffled as runs of bounded length. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the row with the greatest text. Empty input gives empty output.
    """
    docs = deduplicate_by_key(docs)
    spans_col = unique_column_name(docs, "spans")
    original_col = unique_column_name(docs, "original")
    span_bounds = flatten(collect_list(array("start", col("start") + col("n_words"))))
    doc_spans = (
        _find_repeated_spans(docs, window, minimiser_words)
        .groupBy("doc_id")
        .agg(span_bounds.alias(spans_col))
    )
    joined = join_sparse(
        docs, checkpoint_as_table(doc_spans), ["doc_id"], "left"
    ).withColumn(original_col, col("text"))
    cleaned = with_text_batch_columns(
        joined,
        _remove_spans,
        "text binary, n_words long, n_removed long",
        limits=col(spans_col),
    )
    return cleaned.withColumn(
        "text", coalesce(col("text").cast("string"), original_col)
    ).drop(spans_col, original_col)


def _find_repeated_spans(
    docs: DataFrame, window: int, minimiser_words: int
) -> DataFrame:
    texts = docs.select("doc_id", lit(0).cast("long").alias("start"), text_bytes())
    runs = checkpoint_as_table(
        _classify_runs(texts, window, min(minimiser_words, window))
    )
    skewed_runs = runs.filter(col("text").isNotNull()).select("doc_id", "start", "text")
    if not skewed_runs.isEmpty():
        runs = runs.unionByName(_classify_runs(skewed_runs, window, window))
    return runs.filter(col("text").isNull()).select("doc_id", "start", "n_words")


def _classify_runs(passages: DataFrame, window: int, minimiser_words: int) -> DataFrame:
    """Return the duplicate runs in ``passages``, plus the distinct, still unresolved runs of skewed minimisers."""
    emit_minimisers = partial(_emit_minimisers, window, minimiser_words)
    occurrences = checkpoint_as_table(
        map_batches(
            passages, emit_minimisers, "minimiser long, doc_id long, start long"
        )
    )
    counts = occurrences.groupBy("minimiser").agg(
        count("*").alias("runs"), (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_minimisers = checkpoint_as_table(
        counts.filter("is_shared").drop("is_shared")
    )
    # A whole-window minimiser has one distinct text however often it occurs, so it cannot skew a bucket.
    is_skewed = (col("runs") > MAX_BUCKET_RUNS) & lit(minimiser_words < window)
    passage_minimisers = join_skewed(
        occurrences, shared_minimisers, ["minimiser"], "runs"
    ).groupBy("doc_id", "start")
    passage_minimisers = passage_minimisers.agg(
        collect_list("minimiser").alias("shared"),
        collect_list(when(is_skewed, col("minimiser"))).alias("crowded"),
    )
    candidates = join_sparse(
        passages, checkpoint_as_table(passage_minimisers), ["doc_id", "start"]
    )
    runs = map_batches(
        candidates, partial(_emit_runs, window, minimiser_words), _RUNS_SCHEMA
    )
    buckets = runs.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    return map_batches(buckets, partial(_find_bucket_duplicates, window), _RUNS_SCHEMA)


def _find_runs(
    words: Words, window: int, minimiser_words: int
) -> tuple[np.ndarray, ...]:
    """Return each run's minimiser, text index, first word index within the batch and word count."""
    text_idx, window_starts = windows(words.bounds, window)
    minimisers = rolling_reduce(
        rolling_reduce(words.hashes(), minimiser_words),
        window - minimiser_words + 1,
        np.minimum,
    )[window_starts]
    bounds = run_offsets(text_idx, minimisers)
    # The minimiser of a periodic text never changes, so split runs to bound their length.
    run_idx, chunk_idx = ragged_indices(-(-np.diff(bounds) // window))
    run_starts = bounds[run_idx] + chunk_idx * window
    n_words = np.diff(run_starts, append=bounds[-1]) + window - 1
    return (
        minimisers[run_starts].view(np.int64),
        text_idx[run_starts],
        window_starts[run_starts],
        n_words,
    )


def _emit_minimisers(
    window: int, minimiser_words: int, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        minimisers, text_idx, _, _ = _find_runs(
            Words.of(batch["text"].to_pylist()), window, minimiser_words
        )
        yield minimisers, batch["doc_id"].take(text_idx), batch["start"].take(text_idx)


def _emit_runs(window: int, minimiser_words: int, batches: Batches) -> Iterator[list]:
    def extract_shared_runs(batch: pa.RecordBatch) -> Iterator[_Run]:
        words = Words.of(batch["text"].to_pylist())
        shared, skewed = (
            set(batch[name].flatten().to_numpy().tolist())
            for name in ("shared", "crowded")
        )
        doc_ids = batch["doc_id"].to_pylist()
        offsets = (batch["start"].to_numpy() - words.bounds[:-1]).tolist()
        run_columns = (
            column.tolist() for column in _find_runs(words, window, minimiser_words)
        )
        for minimiser, row, first_word, n_words in zip(*run_columns):
            if minimiser in shared:
                text = b" ".join(
                    words.data[
                        words.starts[first_word] : words.ends[first_word + n_words - 1]
                    ].split()
                )
                # Bucket a skewed minimiser's runs by text hash, so they are matched only against exact copies.
                bucket = (
                    xxhash.xxh3_64_intdigest(text) >> 1
                    if minimiser in skewed
                    else minimiser
                )
                yield _Run(
                    bucket,
                    doc_ids[row],
                    first_word + offsets[row],
                    n_words,
                    text,
                    minimiser in skewed,
                )

    return _to_column_batches(
        _deduplicate_runs_locally(
            run for batch in batches for run in extract_shared_runs(batch)
        )
    )


def _deduplicate_runs_locally(runs: Iterable[_Run]) -> Iterator[_Run]:
    """Deduplicate runs by text before the shuffle: keep the earliest document's and mark the rest as duplicates.

    Runs are buffered up to the memory limit so that a copy from an earlier document can still replace them.
    Regardless of row order, each task then shuffles only one document's copy of a common passage per flush.
    """
    runs_by_text, buffer_bytes = {}, 0
    for run in runs:
        copies = runs_by_text.setdefault(run.text, [])
        if copies and copies[0].doc_id < run.doc_id:
            yield run.settled()
            continue
        if copies and copies[0].doc_id > run.doc_id:
            yield from map(_Run.settled, copies)
            buffer_bytes -= len(copies) * (len(run.text) + _RUN_BYTES)
            copies.clear()
        copies.append(run)
        if (
            buffer_bytes := buffer_bytes + len(run.text) + _RUN_BYTES
        ) > _REMEMBERED_BYTES:
            yield from chain.from_iterable(runs_by_text.values())
            runs_by_text, buffer_bytes = {}, 0
    yield from chain.from_iterable(runs_by_text.values())


def _mark_duplicate_runs(runs: Iterable[_Run]) -> Iterator[_Run]:
    """Mark exact copies of an earlier document's run as duplicates. Each bucket must be sorted by ``doc_id``."""
    first_doc_by_text, cache_bytes = {}, 0
    for run in runs:
        if run.text is None:
            yield run
        elif first_doc_by_text.get(run.text, run.doc_id) < run.doc_id:
            yield run.settled()
        else:
            if (cache_bytes := cache_bytes + len(run.text)) > _REMEMBERED_BYTES:
                first_doc_by_text, cache_bytes = {}, 0
            first_doc_by_text[run.text] = run.doc_id
            yield run


def _find_bucket_duplicates(window: int, batches: Batches) -> Iterator[list]:
    def resolve_runs(runs: Iterable[_Run]) -> Iterator[_Run]:
        buffer, buffer_bytes = [], 0
        for run in runs:
            if run.text is None or run.crowded:
                yield run
                continue
            if buffer_bytes > _SORT_BUFFER_BYTES and run.bucket != buffer[-1].bucket:
                yield from _find_repeated_windows(buffer, window)
                buffer, buffer_bytes = [], 0
            buffer.append(run)
            buffer_bytes += len(run.text)
        if buffer:
            yield from _find_repeated_windows(buffer, window)

    runs = (run for batch in batches for run in map(_Run, *batch.to_pydict().values()))
    return _to_column_batches(resolve_runs(_mark_duplicate_runs(runs)))


def _find_repeated_windows(runs: list[_Run], window: int) -> Iterator[_Run]:
    """Sort the windows of complete buckets by content and yield the spans that also occur in an earlier document."""
    words = Words.of([run.text for run in runs])
    run_idx, window_starts = windows(words.bounds, window)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    sort_keys = (
        sliding_window_view(word_ids, window)[window_starts]
        .view(f"S{window * word_ids.itemsize}")
        .ravel()
    )
    order = np.argsort(sort_keys)
    group_bounds = run_offsets(sort_keys[order])
    doc_ids = np.array([run.doc_id for run in runs])[run_idx[order]]
    duplicates = np.sort(
        order[
            doc_ids
            > np.repeat(
                np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
            )
        ]
    )
    span_bounds = run_offsets(window_starts[duplicates] - np.arange(len(duplicates)))
    for first_window, n_windows in zip(
        duplicates[span_bounds[:-1]].tolist(), np.diff(span_bounds).tolist()
    ):
        run = runs[run_idx[first_window]]
        start = run.start + int(
            window_starts[first_window] - words.bounds[run_idx[first_window]]
        )
        yield _Run(run.doc_id, run.doc_id, start, n_windows + window - 1)


def _to_column_batches(runs: Iterator[_Run]) -> Iterator[list]:
    runs = _merge_duplicate_runs(runs)
    while batch := list(islice(runs, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]


def _merge_duplicate_runs(runs: Iterable[_Run]) -> Iterator[_Run]:
    """Merge consecutive duplicate runs that overlap or touch, so that a fully copied document is a single row."""
    pending = None
    for run in runs:
        if run.text is not None:
            yield run
        elif (
            pending
            and run.doc_id == pending.doc_id
            and 0 <= run.start - pending.start <= pending.n_words
        ):
            pending = pending._replace(
                n_words=max(pending.n_words, run.start - pending.start + run.n_words)
            )
        else:
            if pending:
                yield pending
            pending = run
    if pending:
        yield pending


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    """Yield each text with its spans removed (null if unchanged), its original word count and the number removed."""
    for batch in batches:
        words = Words.of(batch["text"].to_pylist())
        cleaned_texts = [None] * batch.num_rows
        n_removed = np.zeros(batch.num_rows, np.int64)
        for row in np.flatnonzero(batch["limits"].is_valid()):
            doc_start, doc_stop = words.bounds[row : row + 2]
            starts, stops = np.sort(
                batch["limits"][row].values.to_numpy().reshape(-1, 2) + doc_start,
                axis=0,
            ).T
            retained_spans = [
                (begin, end)
                for begin, end in zip([doc_start, *stops], [*starts, doc_stop])
                if begin < end
            ]
            n_removed[row] = (
                doc_stop - doc_start - sum(end - begin for begin, end in retained_spans)
            )
            cleaned_texts[row] = b"".join(
                words.data[
                    words.ends[begin - 1] if i else words.starts[begin] : words.ends[
                        end - 1
                    ]
                ]
                for i, (begin, end) in enumerate(retained_spans)
            )
        yield cleaned_texts, words.counts, n_removed
