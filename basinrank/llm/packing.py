"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Best-fit decreasing (Ding et al., 2024) gives an initial packing, and a swap-based local search reduces the bin count.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from basinrank.llm.arrays import counts_to_offsets, ragged_indices
from basinrank.llm.frames import Batches, deduplicate_by_key, map_batches, text_bytes
from basinrank.llm.tokenization import Vocabulary, WordEncoder
from basinrank.sources.scratch import checkpoint_as_table

SEQUENCE_TOKENS = 2048
_ID_BYTES = 4

# The lengths of the pieces in one sequence.
Bin = list[int]


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields only the end token, and a very long one is
    encoded a megabyte at a time. Rows with a null ``doc_id`` are dropped, duplicate ids are deduplicated by keeping
    the maximum text, and other columns are ignored. Empty input gives empty output.
    """

    def split_batches(batches: Batches) -> Iterator[tuple]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            ids, bounds = encoder.ids(batch["text"].to_pylist())
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(bounds) + 1
            doc_idx, piece_idx = ragged_indices(-(-doc_lengths // capacity))
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(counts_to_offsets(lengths) * _ID_BYTES),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, piece_idx * capacity, lengths, packed_ids

    texts = deduplicate_by_key(docs.select("doc_id", text_bytes()))
    return map_batches(
        texts,
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, laid out contiguously from 0.

    ``pieces`` needs the ``doc_id``, ``piece`` and ``length`` columns from ``split_into_pieces``. Other columns pass
    through, and existing output columns are replaced. Pieces are hash-partitioned into shards of about
    ``shard_pieces``, so each shard has the corpus's length distribution and packing it independently wastes at most
    about one sequence. Only keys and lengths are shuffled to the shards. Ties are broken by id, so the result does
    not depend on the input partitioning.
    """
    pieces = checkpoint_as_table(pieces.drop("sequence_id", "offset"))
    num_shards = max(math.ceil(pieces.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins = swap_search(
            best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
        )
        lengths = np.fromiter(chain(*bins), np.int64)
        bin_sizes = [len(items) for items in bins]
        bin_idx = ragged_indices(bin_sizes)[0]
        starts = counts_to_offsets(lengths)[:-1]
        offsets = starts - starts[counts_to_offsets(bin_sizes)[bin_idx]]
        sort_order = np.argsort(lengths, kind="stable")
        sequence_ids = bin_idx[sort_order] * num_shards + shard["shard"][0].as_py()
        columns = [shard["doc_id"], shard["piece"], sequence_ids, offsets[sort_order]]
        return pa.table(columns, ["doc_id", "piece", "sequence_id", "offset"])

    sharded = pieces.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), num_shards).alias("shard"),
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "doc_id long, piece int, sequence_id long, offset long"
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin with the least free space that fits it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot be packed into sequences of {capacity}"
            )
        # Bit r of ``free_space_mask`` is set if some bin has exactly r tokens of free space.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(length)
        bins_by_free_space[free_space - length].append(items)
        free_space_mask |= 1 << (free_space - length)
    return bins


def swap_search(bins: list[Bin], capacity: int) -> list[Bin]:
    """Improve a packing by moving or swapping up to two pieces in each direction between underfull bins.

    Every step shifts tokens from an emptier to a fuller bin. This increases the sum of squared loads, concentrating
    the free space in a few bins until they are empty. The search stops when no step improves the packing or the bin
    count reaches its lower bound.
    """
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [items for items in bins if sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the remaining bins. Return whether any piece moved."""
    candidates = _SwapCandidateIndex()
    heap = [(-sum(items), bin_idx) for bin_idx, items in enumerate(bins)]
    improved = False
    heap.sort()
    for _, bin_idx in heap:
        candidates.publish(bin_idx, bins[bin_idx])
    while heap:
        negative_load, bin_idx = heapq.heappop(heap)
        target = bins[bin_idx]
        if not target or -negative_load != sum(target):
            continue
        candidates.withdraw(bin_idx)
        while swap := candidates.best_for(target, capacity - sum(target)):
            source_idx, incoming, outgoing = swap
            _move_pieces(incoming, bins[source_idx], target)
            _move_pieces(outgoing, target, bins[source_idx])
            candidates.publish(source_idx, bins[source_idx])
            heapq.heappush(heap, (-sum(bins[source_idx]), source_idx))
            improved = True
    return improved


def _move_pieces(lengths: Sequence[int], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


def _singles_and_pairs(items: Bin) -> list[tuple[int, ...]]:
    counts = Counter(items)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [*combinations(counts, 1), *combinations(counts, 2), *equal_pairs]


class _SwapCandidateIndex:
    """Index of swap candidates (one or two pieces from the same bin), keyed by total length."""

    def __init__(self) -> None:
        self._by_total = defaultdict(list)
        self._totals = 0
        self._versions = Counter()

    def withdraw(self, bin_idx: int) -> None:
        """Invalidate a bin's candidates. Stale entries are removed lazily on lookup."""
        self._versions[bin_idx] += 1

    def publish(self, bin_idx: int, items: Bin) -> None:
        """Replace a bin's candidates."""
        self.withdraw(bin_idx)
        for lengths in _singles_and_pairs(items):
            self._by_total[sum(lengths)].append(
                (bin_idx, self._versions[bin_idx], lengths)
            )
            self._totals |= 1 << sum(lengths)

    def best_for(self, target: Bin, free_space: int) -> tuple | None:
        """Return the swap that best fills ``free_space`` as (source bin, incoming lengths, outgoing lengths)."""
        best_swap, gain = None, 0
        for outgoing in [(), *_singles_and_pairs(target)]:
            if gain == free_space:
                break
            if candidate := self._largest(
                sum(outgoing) + gain, sum(outgoing) + free_space
            ):
                best_swap = (*candidate, outgoing)
                gain = sum(candidate[1]) - sum(outgoing)
        return best_swap

    def _largest(self, min_exclusive: int, max_inclusive: int) -> tuple | None:
        while (
            total := (self._totals & (2 << max_inclusive) - 1).bit_length() - 1
        ) > min_exclusive:
            candidates = self._by_total[total]
            while candidates:
                bin_idx, version, lengths = candidates[-1]
                if version == self._versions[bin_idx]:
                    return bin_idx, lengths
                candidates.pop()
            self._totals ^= 1 << total
        return None
