"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Scores are integer inner products, so scores and ties are exact. Anchors and candidates are hash-partitioned into
size-bounded blocks, and a *cell* pairs one block of each. Each cell runs a tiled matrix multiplication and keeps a
top-k heap per query; Spark then merges the heaps across cells. The first pass finds the positives, and the second
searches a score window below each of them (Moreira et al., 2024). The cross join is never materialised as rows.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from basinrank.functions.numeric import finite
from basinrank.llm.arrays import ragged_indices
from basinrank.llm.frames import deduplicate_by_key
from basinrank.llm.strassen import inner_products
from basinrank.session import get_shuffle_partitions
from basinrank.sources.scratch import checkpoint_as_table

BLOCK_BYTES = 16 * 2**20

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
# Per-row memory overhead on top of the vector itself, mostly for an anchor's heaps.
_ROW_BYTES = 512
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SEARCH_RESULT_SCHEMA = "anchor_id long, slot long, vec_id long, score long"


@dataclass(frozen=True)
class Mining:
    """Number of positives and negatives to mine, and the negatives' score window in percent of the positive's score.

    Each vector component ``x`` is quantised to ``floor(scale * x)``. ``max_percent`` filters out likely false
    negatives (mislabelled positives).
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets.

    ``vectors`` must have ``vec_id``, ``embedding`` and an integer ``label``. The result has ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are the top-scoring other rows with the same label. Each positive is paired with the
    top-scoring rows of other labels within its score window, ranked from 1; the window is empty if the positive
    scores below zero. Every anchor is compared with all rows, and ties are broken by the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Duplicate ids are
    deduplicated by keeping the greatest vector. Shorter vectors are zero-padded, other columns are ignored, and
    empty input gives no triplets. Raises ``ValueError`` if a vector's norm is large enough that a score could
    overflow 64 bits.
    """
    points = checkpoint_as_table(_quantize_vectors(vectors, is_anchor, config.scale))
    grid = _BlockGrid.over(points)
    anchors = points.filter("is_anchor")
    unbounded_window = {"lows": array(lit(_LOWEST + 1)), "highs": array(lit(_HIGHEST))}
    positives = grid.search(
        anchors.withColumns(unbounded_window), config.positives, same_label=True
    )
    positives = positives.select("anchor_id", F.col("rank") - 1, "vec_id", "score")
    positives = checkpoint_as_table(
        positives.toDF("anchor_id", "slot", "positive_id", "positive_score")
    )

    one_percent = F.col("positive_score").cast("decimal(21, 2)") / 100
    bounds = {
        "lows": ceil(one_percent * config.min_percent),
        "highs": floor(one_percent * config.max_percent),
    }
    by_slot = array_sort(
        collect_list(
            struct("slot", *(col.cast("long").alias(n) for n, col in bounds.items()))
        )
    )
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        *(by_slot[name].alias(name) for name in bounds)
    )
    negatives = grid.search(
        anchors.join(windows, "vec_id"), config.negatives, same_label=False
    )
    negatives = negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return negatives.join(positives, ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    columns = [
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.col("embedding").cast("array<double>"),
    ]
    df = vectors.select(*columns, is_anchor).toDF(
        "vec_id", "label", "point", "is_anchor"
    )
    valid_df = df.filter(
        F.col("label").isNotNull() & forall("point", lambda x: finite(x).isNotNull())
    )
    return deduplicate_by_key(valid_df, "vec_id", "point").withColumn(
        "point", transform("point", lambda x: floor(scale * x))
    )


@dataclass(frozen=True)
class _BlockGrid:
    """Partitioning of the search into a grid of anchor blocks by candidate blocks. All ``points`` are candidates."""

    points: DataFrame
    dimensions: int
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def over(cls, points: DataFrame) -> _BlockGrid:
        """Size the grid so that blocks are at most about ``BLOCK_BYTES`` and every task gets a cell."""
        squared_norm = aggregate(
            "point", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stats = points.agg(
            count("*"),
            count_if("is_anchor"),
            F.max(F.size("point")),
            F.max(squared_norm),
        )
        n_rows, n_anchors, dimensions, max_score = (
            value or 0 for value in stats.first()
        )
        if max_score >= _HIGHEST / 2:
            raise ValueError(
                f"Scores of up to {max_score:.3g} do not fit in 64 bits; choose a smaller scale"
            )
        rows_per_block = max(BLOCK_BYTES // (8 * dimensions + _ROW_BYTES), 1)
        anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
        min_blocks = min(
            get_shuffle_partitions(points.sparkSession) / anchor_blocks,
            n_rows / _TILE_CANDIDATES,
        )
        return cls(
            points,
            dimensions,
            anchor_blocks,
            math.ceil(max(n_rows / rows_per_block, min_blocks, 1)),
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` candidates and their ``rank`` for each anchor and ``slot`` (score window index)."""
        dimensions = self.dimensions

        def search_cell(cell_anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_cell(cell_anchors, candidates, dimensions, k, same_label)

        def assign_block(n_blocks: int) -> Column:
            return pmod(xxhash64("vec_id"), n_blocks).cast("int")

        def explode_blocks(n_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(n_blocks - 1)))

        def group_by_cell(
            df: DataFrame, anchor_block: Column, candidate_block: Column
        ) -> GroupedData:
            return (
                df.select("*", anchor_block, candidate_block)
                .toDF(*df.columns, "down", "across")
                .groupBy("down", "across")
            )

        candidates = group_by_cell(
            self.points,
            explode_blocks(self.anchor_blocks),
            assign_block(self.candidate_blocks),
        )
        cells = group_by_cell(
            anchors,
            assign_block(self.anchor_blocks),
            explode_blocks(self.candidate_blocks),
        ).cogroup(candidates)
        # Spark also applies the per-query rank limit before the shuffle, which merges the heaps within each task.
        rank = row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "vec_id")
        )
        return (
            cells.applyInArrow(search_cell, _SEARCH_RESULT_SCHEMA)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )


class _WindowHeaps:
    """One top-k heap per anchor and slot, limited to candidates that score within that slot's window.

    The top k of several heaps equal the top k of their combined input, so tiles and cells can be merged in any order.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, size: int) -> None:
        self._lows = lows
        self._highs = highs
        self._size = size
        self._heaps: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the heaps from a tile of scores. Eligible columns must be in ascending id order."""
        for slot, (low, high) in enumerate(zip(self._lows.T, self._highs.T)):
            in_window = (scores >= low[:, None]) & (scores <= high[:, None])
            anchors = np.flatnonzero(in_window.any(axis=1))
            remaining = np.where(in_window[anchors], scores[anchors], _LOWEST)
            rows = np.arange(len(anchors))
            for _ in range(self._size):
                best = remaining.argmax(axis=1)
                for anchor, score, vec_id in zip(
                    anchors.tolist(), remaining[rows, best].tolist(), ids[best].tolist()
                ):
                    if score > _LOWEST:
                        self._push(anchor, slot, (score, -vec_id))
                remaining[rows, best] = _LOWEST

    def entries(self, anchor_ids: np.ndarray) -> np.ndarray:
        """Return one row of (anchor id, slot, candidate id, score) per heap entry."""
        rows = [
            (anchor_ids[anchor], slot, -negated_id, score)
            for (anchor, slot), heap in self._heaps.items()
            for score, negated_id in heap
        ]
        return np.array(rows, np.int64).reshape(-1, 4)

    def _push(self, anchor: int, slot: int, entry: tuple[int, int]) -> None:
        heap = self._heaps.setdefault((anchor, slot), [])
        (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(heap, entry)
        if len(heap) == self._size:
            # A full heap rejects scores below its minimum, so raise the window's lower bound to prune them early.
            self._lows[anchor, slot] = heap[0][0]


def _search_cell(
    anchors: pa.Table, candidates: pa.Table, dimensions: int, k: int, same_label: bool
) -> pa.Table:
    sort_keys = [
        (name, "ascending")
        for name in (["label", "vec_id"] if same_label else ["vec_id"])
    ]
    anchors = anchors.sort_by(sort_keys)
    candidates = candidates.sort_by(sort_keys)
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()
    points = _to_padded_matrix(candidates["point"], 0, dimensions)
    results = [np.empty((0, 4), np.int64)]
    for batch_start in range(0, len(anchors), _TILE_ANCHORS):
        batch = anchors[batch_start : batch_start + _TILE_ANCHORS]
        anchor_ids = batch["vec_id"].to_numpy()
        anchor_labels = batch["label"].to_numpy()
        anchor_points = _to_padded_matrix(batch["point"], 0, dimensions)
        start = 0
        stop = len(ids)
        if same_label:
            start = labels.searchsorted(anchor_labels[0])
            stop = labels.searchsorted(anchor_labels[-1], "right")
        heaps = _WindowHeaps(
            _to_padded_matrix(batch["lows"], _HIGHEST),
            _to_padded_matrix(batch["highs"], _LOWEST),
            k,
        )
        for tile_start in range(start, stop, _TILE_CANDIDATES):
            tile = slice(tile_start, min(tile_start + _TILE_CANDIDATES, stop))
            scores = inner_products(anchor_points, points[tile])
            scores[
                ((anchor_labels[:, None] == labels[tile]) != same_label)
                | (anchor_ids[:, None] == ids[tile])
            ] = _LOWEST
            heaps.offer(scores, ids[tile])
        results.append(heaps.entries(anchor_ids))
    return pa.table(
        list(np.concatenate(results).T), ["anchor_id", "slot", "vec_id", "score"]
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, fill_value: int, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with at least ``min_width`` columns, padding rows with ``fill_value``."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=min_width)), fill_value, np.int64)
    matrix[ragged_indices(lengths)] = lists.flatten().to_numpy()
    return matrix
