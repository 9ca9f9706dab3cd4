"""Gradient-boosted regression trees, trained for many models at once (e.g. one per fold or per month).

Rows are binned once, using bin edges computed from each model's own rows, and packed into blocks. Each pass over the
blocks then grows one level of the current tree of *every* model: tasks build partial histograms keyed by model, node,
feature and bin, Spark aggregates them, and splits are chosen from the totals. The number of passes is therefore
independent of the number of models.

A model whose rows fit in one task is trained entirely within that task, with no histogram shuffle. Both code paths
perform the same operations on the same integers, so they produce identical trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    explode,
    lit,
    percentile_approx,
    posexplode,
    size,
)
from pyspark.sql.types import ArrayType

from basinrank.errors import SummaryTooLargeError
from basinrank.models.fitting import as_matrix, chunk_by_size, thresholds_between
from basinrank.models.histograms import (
    BinnedRows,
    TreeSampler,
    TreeBuilder,
    TreeEnsemble,
)
from basinrank.operators.lookup import broadcast_if_small
from basinrank.settings import BoostingParams
from basinrank.sources.scratch import (
    pin,
    checkpoint_as_table,
    release_checkpoint,
    scratch_scope,
)
from basinrank.sources.summaries import collect_summary

# A binned row with nine features takes up to 54 bytes. Rows are processed one block at a time.
TASK_ROWS = 2**23
BLOCK_ROWS = 2**16
# Number of blocks sorted together when a model is trained within a single task.
SORTED_BLOCKS = 16
# Approximate number of rows per band (range partition) when sorting a feature's distinct values.
BAND_ROWS = 2**20
# Size limit for all models in one fit and their histograms, which are held on the driver and sent to the tasks.
MAX_MODELS_BYTES = 256 * 2**20
# Each pass reapplies the trees built since the predictions were last checkpointed.
TREES_PER_CHECKPOINT = 4

TREES_SCHEMA = "model long, tree long, mean double, features array<long>, thresholds array<double>, steps array<double>"

_BINNED_SCHEMA = (
    "model long, bins binary, labels binary, lots binary, predictions binary"
)
# Quantising residuals to this many bits keeps the sum over a block exact, even as a double.
_RESIDUAL_BITS = 32
_CELL_BYTES = 32
_MIN_BUFFERED_ROWS = 2**18
_BAND = ["model", "input", "band"]
_BAND_VALUES = "model long, input long, band long, values binary"
_SAMPLES_PER_BAND = 200

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Booster:
    """A fitted model: the label ``mean`` plus trees whose leaves add the mean residual scaled by the learning rate."""

    mean: float
    trees: TreeEnsemble

    @classmethod
    def from_table(cls, table: pa.Table) -> Booster:
        """Deserialise a model from an Arrow table with one row per tree."""
        table = table.sort_by("tree")
        arrays = (
            as_matrix(table[name]) for name in ("features", "thresholds", "steps")
        )
        return cls(table["mean"][0].as_py(), TreeEnsemble(*arrays))

    def to_table(self, model: int = 0) -> pa.Table:
        """Serialise the model to an Arrow table with one row per tree, matching ``TREES_SCHEMA``."""
        count, arrays = len(self.trees.steps), {
            name: list(rows) for name, rows in vars(self.trees).items()
        }
        return pa.table(
            {
                "model": [model] * count,
                "tree": range(count),
                "mean": [self.mean] * count,
                **arrays,
            }
        )


def fit_boosters(examples: DataFrame, params: BoostingParams) -> dict[int, Booster]:
    """Fit one booster per ``model`` ID using squared loss.

    Each row must have finite ``inputs``, a ``label`` of moderate magnitude, and a random sampling key, ``lot``, that
    determines which trees train on it. A fitted model depends only on its own rows, not on the other models, the
    partitioning or the cluster.

    When models share training rows, ``model`` can be an array of IDs so that each row is stored and read only once.
    """
    with scratch_scope(examples.sparkSession):
        model_col = col("model").cast(
            "array<long>" if _has_shared_rows(examples) else "long"
        )
        examples = checkpoint_as_table(
            examples.select(model_col, "inputs", "label", "lot")
        )
        states, boosters = _compute_initial_states(examples, params), {}
        small_ids = [
            model for model, state in states.items() if state.rows <= TASK_ROWS
        ]
        for train, models in (
            (_train_in_tasks, small_ids),
            (_grow_in_shared_passes, sorted(states.keys() - small_ids)),
        ):
            if models:
                boosters |= train(
                    _filter_by_models(models, examples),
                    {n: states[n] for n in models},
                    params,
                )
    return boosters


def predictions(
    boosters: Mapping[int, Booster], model: Column, inputs: Column
) -> Column:
    """Score each row's ``inputs`` with its ``model``, without a shuffle. Returns null for unknown models."""

    @arrow_udf("double")
    def predict(models: pa.Array, vectors: pa.Array) -> pa.Array:
        models, vectors, scores = (
            models.to_numpy(False),
            as_matrix(vectors),
            np.full(len(models), np.nan),
        )
        for model_id in boosters.keys() & np.unique(models).tolist():
            booster = boosters[model_id]
            mask = models == model_id
            scores[mask] = booster.trees.predict(vectors[mask], booster.mean)
        return pa.array(scores, from_pandas=True)

    return predict(model, inputs)


def staged_errors(examples: DataFrame, boosters: Mapping[int, Booster]) -> DataFrame:
    """Compute the row count ``n`` and ``mse`` per ``model`` and ``n_trees`` (starting at 0) in a single pass."""

    def sum_squared_errors(batches: Batches) -> Batches:
        for model, rows in _split_by_model(batches):
            booster, labels = boosters[model], rows["label"].to_numpy()
            stages = booster.trees.staged(as_matrix(rows["inputs"]), booster.mean)
            sse = sum(
                ((labels[chunk, None] - predicted) ** 2).sum(axis=0)
                for chunk, predicted in stages
            )
            constants = {
                "model": np.full(len(sse), model),
                "n": np.full(len(sse), len(labels)),
            }
            yield pa.record_batch(
                {**constants, "n_trees": np.arange(len(sse)), "squares": sse}
            )

    sorted_df = examples.select("model", "inputs", "label").sortWithinPartitions(
        "model"
    )
    sums = sorted_df.mapInArrow(
        sum_squared_errors, "model long, n long, n_trees long, squares double"
    ).groupBy("model", "n_trees")
    return sums.agg(F.sum("n").alias("n"), (F.sum("squares") / F.sum("n")).alias("mse"))


@dataclass(frozen=True)
class _InitialState:
    """Per-model statistics computed before training. ``edges`` holds the upper bin edges of each feature."""

    rows: int
    mean: float
    unit: float
    edges: np.ndarray

    def binned(self, rows: pa.Table | pa.RecordBatch) -> BinnedRows:
        columns = map(np.searchsorted, self.edges, as_matrix(rows["inputs"]).T)
        bins = np.stack([column.astype(np.uint8) for column in columns])
        return BinnedRows(
            bins,
            rows["label"].to_numpy(),
            rows["lot"].to_numpy(),
            np.full(len(rows), self.mean),
        )

    def finished(self, trees: TreeEnsemble) -> Booster:
        return Booster(
            self.mean,
            TreeEnsemble(
                trees.features,
                self.edges[trees.features, trees.thresholds],
                trees.steps,
            ),
        )


def _has_shared_rows(examples: DataFrame) -> bool:
    return isinstance(examples.schema["model"].dataType, ArrayType)


def _explode_models(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("model", explode("model")) if _has_shared_rows(rows) else rows
    )


def _filter_by_models(models: list[int], examples: DataFrame) -> DataFrame:
    if _has_shared_rows(examples):
        return examples.withColumn(
            "model", F.filter("model", lambda model: model.isin(models))
        )
    return examples.where(col("model").isin(models))


def _compute_initial_states(
    examples: DataFrame, params: BoostingParams
) -> dict[int, _InitialState]:
    # Sum as decimals: unlike a sum of doubles, the result does not depend on row order.
    label_sum = F.sum(col("label").cast("decimal(38, 18)"))
    width = F.max(size("inputs"))
    stats_df = examples.groupBy("model").agg(
        F.count("*"), label_sum, F.min("label"), F.max("label"), width
    )
    stats_df = _explode_models(
        stats_df.toDF("model", "rows", "total", "low", "high", "width")
    )
    summaries = stats_df.groupBy("model").agg(
        F.sum("rows"), F.sum("total"), F.max("high") - F.min("low"), F.max("width")
    )
    summaries = collect_summary(summaries, "models to fit together")
    if not summaries:
        return {}
    n_features = summaries[0][-1]
    if (
        len(summaries)
        * 2**params.depth
        * (params.trees + n_features * params.bins)
        * _CELL_BYTES
        > MAX_MODELS_BYTES
    ):
        raise SummaryTooLargeError(
            f"{len(summaries):,} models of this size are too many to fit together"
        )

    edges = {
        model: np.full((n_features, params.bins), np.inf) for model, *_ in summaries
    }
    for model, bins in _split_by_model(
        [
            _compute_bin_ranges(
                examples, params.bins, [n_rows for _, n_rows, *_ in summaries]
            )
        ]
    ):
        feature, bin_index, low, high = (
            bins[name].to_numpy() for name in ("input", "bin", "low", "high")
        )
        inner = np.flatnonzero(feature[1:] == feature[:-1])
        edges[model][feature[inner], bin_index[inner]] = thresholds_between(
            high[inner], low[inner + 1]
        )

    states = {}
    for model, n_rows, label_sum, label_range, _ in summaries:
        unit = math.ldexp(
            1,
            math.frexp(label_range)[1] - min(_RESIDUAL_BITS, 60 - n_rows.bit_length()),
        )
        states[model] = _InitialState(
            n_rows, float(label_sum / n_rows), unit, edges[model]
        )
    return states


def _compute_bin_ranges(
    examples: DataFrame, bins: int, row_counts: list[int]
) -> pa.Table:
    """Return the minimum and maximum value of each bin.

    Distinct values are divided evenly among the bins, or get one bin each if there are few enough. They are shuffled
    as sorted arrays, range-partitioned into bands, and ranked exactly using the cumulative size of the lower bands.
    """
    boundaries = _compute_band_boundaries(examples, max(row_counts))

    def split_into_bands(batches: Batches) -> Batches:
        for model, table in _split_by_model(_buffer_batches(batches)):
            for feature, column in enumerate(as_matrix(table["inputs"]).T):
                values = np.unique(column + 0.0)
                parts = np.split(
                    values, values.searchsorted(boundaries.get((model, feature), []))
                )
                bands = {
                    band: part.tobytes() for band, part in enumerate(parts) if len(part)
                }
                keys = {
                    "model": [model] * len(bands),
                    "input": [feature] * len(bands),
                    "band": list(bands),
                }
                yield pa.record_batch({**keys, "values": list(bands.values())})

    def merge_band(table: pa.Table) -> pa.Table:
        values = np.unique(np.frombuffer(b"".join(table["values"].to_pylist())))
        return pa.table(
            {
                **{key: table[key][:1] for key in _BAND},
                "values": [values.tobytes()],
                "n": [len(values)],
            }
        )

    def find_bin_endpoints(batches: Batches) -> Batches:
        for band in (band for batch in batches for band in batch.to_pylist()):
            values = np.frombuffer(band["values"])
            bin_indices = (
                (band["below"] + np.arange(len(values)))
                * bins
                // max(band["distinct"], bins)
            )
            endpoints = np.flatnonzero(
                np.diff(bin_indices, prepend=-1) | np.diff(bin_indices, append=bins)
            )
            keys = {
                key: np.full(len(endpoints), band[key]) for key in ("model", "input")
            }
            yield pa.record_batch(
                {**keys, "bin": bin_indices[endpoints], "value": values[endpoints]}
            )

    partial_bands_df = examples.select("model", "inputs").mapInArrow(
        split_into_bands, _BAND_VALUES
    )
    partial_bands_df = partial_bands_df.repartition(
        math.ceil(sum(row_counts) / _MIN_BUFFERED_ROWS), *_BAND
    )
    bands_df = pin(
        partial_bands_df.groupBy(*_BAND).applyInArrow(
            merge_band, f"{_BAND_VALUES}, n long"
        )
    )
    feature_window = Window.partitionBy("model", "input")
    offset = (F.sum("n").over(feature_window.orderBy("band")) - col("n")).alias("below")
    offsets_df = broadcast_if_small(
        bands_df.select(
            *_BAND, offset, F.sum("n").over(feature_window).alias("distinct")
        )
    )
    ranges = bands_df.join(offsets_df, _BAND).mapInArrow(
        find_bin_endpoints, "model long, input long, bin long, value double"
    )
    ranges = ranges.groupBy("model", "input", "bin")
    ranges = ranges.agg(F.min("value").alias("low"), F.max("value").alias("high"))
    return ranges.toArrow().sort_by([("input", "ascending"), ("bin", "ascending")])


def _compute_band_boundaries(
    examples: DataFrame, max_rows: int
) -> dict[tuple[int, int], list[float]]:
    """Estimate band boundaries per model and feature. They affect only load balancing, never the bins."""
    if (n_bands := math.ceil(max_rows / BAND_ROWS)) == 1:
        return {}
    sample_df = examples.sample(min(_SAMPLES_PER_BAND / BAND_ROWS, 1.0), seed=0)
    sample_df = _explode_models(sample_df).select(
        "model", posexplode("inputs").alias("input", "value")
    )
    bounds_df = sample_df.groupBy("model", "input").agg(
        percentile_approx("value", [n / n_bands for n in range(1, n_bands)])
    )
    return {
        (model, feature): bounds
        for model, feature, bounds in collect_summary(bounds_df, "inputs of all models")
    }


def _build_binned_blocks(
    rows: DataFrame, outsets: dict[int, _InitialState]
) -> DataFrame:
    """Bin the rows and pack them into blocks. Each output row holds up to ``BLOCK_ROWS`` rows of one model."""

    def pack_blocks(batches: Batches) -> Batches:
        for model, table in _split_by_model(_buffer_batches(batches)):
            for offset in range(0, len(table), BLOCK_ROWS):
                yield _serialize_block(
                    model, outsets[model].binned(table.slice(offset, BLOCK_ROWS))
                )

    return rows.mapInArrow(pack_blocks, _BINNED_SCHEMA)


def _train_in_tasks(
    rows: DataFrame, outsets: dict[int, _InitialState], params: BoostingParams
) -> dict[int, Booster]:
    def train_partition(batches: Batches) -> Batches:
        for model, model_blocks in groupby(_deserialize_blocks(batches), itemgetter(0)):
            coalesced = _coalesce_blocks(
                (block for _, block in model_blocks), SORTED_BLOCKS
            )
            blocks = [
                block for chunk in coalesced for block in chunk.in_runs(BLOCK_ROWS)
            ]
            state, trees, samples = (
                outsets[model],
                TreeEnsemble.blank(params),
                [None] * len(blocks),
            )
            for tree_index in range(params.trees):
                tree, sampler = trees[tree_index : tree_index + 1], TreeSampler.of(
                    tree_index, params
                )
                builder = TreeBuilder(
                    trees, tree_index, params.learning_rate * state.unit
                )
                samples = [
                    block.sample(sampler, state.unit, previous)
                    for block, previous in zip(blocks, samples)
                ]
                for level in range(params.depth):
                    hist_args = (tree, level, builder.to_count, params.bins)
                    builder.split(
                        sum(
                            block.histogram(sample, *hist_args)
                            for block, sample in zip(blocks, samples)
                        )
                    )
                for block in blocks:
                    block.advance(tree)
            yield from state.finished(trees).to_table(model).to_batches()

    # Training costs far more than reading, so partition by model rather than by size. The largest models go first.
    models = sorted(outsets, key=lambda model: -outsets[model].rows)
    partition_id = (array_position(lit(models), col("model")) - 1).cast("int")
    trees_df = (
        _build_binned_blocks(rows, outsets)
        .repartitionById(len(models), partition_id)
        .mapInArrow(train_partition, TREES_SCHEMA)
    )
    return {
        model: Booster.from_table(table)
        for model, table in _split_by_model([trees_df.toArrow()])
    }


def _grow_in_shared_passes(
    rows: DataFrame, outsets: dict[int, _InitialState], params: BoostingParams
) -> dict[int, Booster]:
    trees = {model: TreeEnsemble.blank(params) for model in outsets}
    units = {model: state.unit for model, state in outsets.items()}
    # Passes are short, so use one task per core and stream the blocks through it.
    blocks_df, n_checkpointed = (
        pin(
            _build_binned_blocks(rows, outsets).repartition(
                rows.sparkSession.sparkContext.defaultParallelism
            )
        ),
        0,
    )
    for tree_index in range(params.trees):
        if tree_index - n_checkpointed == TREES_PER_CHECKPOINT:
            finished = {
                model: trees[model][n_checkpointed:tree_index] for model in outsets
            }
            stale_df, blocks_df, n_checkpointed = (
                blocks_df,
                pin(
                    blocks_df.mapInArrow(
                        partial(_update_predictions, finished), _BINNED_SCHEMA
                    )
                ),
                tree_index,
            )
            release_checkpoint(stale_df)
        builders = {
            model: TreeBuilder(trees[model], tree_index, params.learning_rate * unit)
            for model, unit in units.items()
        }
        for level in range(params.depth):
            recent = {
                model: (
                    trees[model][n_checkpointed : tree_index + 1],
                    builders[model].to_count,
                )
                for model in outsets
            }
            histogram_fn = partial(
                _build_histograms,
                recent,
                TreeSampler.of(tree_index, params),
                level,
                units,
                params,
            )
            cells = blocks_df.mapInArrow(
                histogram_fn, "model long, cell long, rows long, total long"
            ).groupBy("model", "cell")
            cells = cells.agg(
                F.sum("rows").alias("rows"), F.sum("total").alias("total")
            )
            cells_by_model = dict(_split_by_model([cells.toArrow()]))
            for model, builder in builders.items():
                histogram = np.zeros(
                    (2, len(builder.to_count), *outsets[model].edges.shape), np.int64
                )
                if model in cells_by_model:
                    cell, *sums = (
                        cells_by_model[model][name].to_numpy()
                        for name in ("cell", "rows", "total")
                    )
                    histogram.reshape(2, -1)[:, cell] = sums
                builder.split(histogram)
    return {model: outsets[model].finished(trees[model]) for model in outsets}


def _build_histograms(
    recent: dict[int, tuple[TreeEnsemble, np.ndarray]],
    draw: TreeSampler,
    level: int,
    units: dict[int, float],
    params: BoostingParams,
    batches: Batches,
) -> Batches:
    """Yield a partial histogram per model in the partition, for the given nodes of its last tree in ``recent``."""
    totals: dict[int, np.ndarray] = {}
    for model, block in _deserialize_blocks(batches):
        trees, nodes = recent[model]
        block.advance(trees[:-1])
        histogram = block.histogram(
            block.sample(draw, units[model]), trees[-1:], level, nodes, params.bins
        )
        totals[model] = totals.get(model, 0) + histogram.reshape(2, -1)
    for model, (counts, sums) in totals.items():
        columns = {
            "model": np.full_like(counts, model),
            "cell": np.arange(len(counts)),
            "rows": counts,
            "total": sums,
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _update_predictions(
    finished: Mapping[int, TreeEnsemble], batches: Batches
) -> Batches:
    for model, block in _deserialize_blocks(batches):
        block.advance(finished[model])
        yield _serialize_block(model, block)


def _serialize_block(model: int, block: BinnedRows) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "model": [model],
            **{name: [array.tobytes()] for name, array in vars(block).items()},
        }
    )


def _deserialize_blocks(batches: Batches) -> Iterator[tuple[int, BinnedRows]]:
    dtypes = {
        "bins": np.uint8,
        "labels": np.float64,
        "lots": np.int64,
        "predictions": np.float64,
    }
    for batch in batches:
        for i, model in enumerate(batch["model"].to_pylist()):
            bins, labels, *rest = (
                np.frombuffer(batch[name][i].as_py(), dtype)
                for name, dtype in dtypes.items()
            )
            yield model, BinnedRows(bins.reshape(-1, len(labels)), labels, *rest)


def _coalesce_blocks(
    blocks: Iterable[BinnedRows], size_in_blocks: int = 1
) -> Iterator[BinnedRows]:
    """Concatenate consecutive blocks into larger ones of up to ``size_in_blocks * BLOCK_ROWS`` rows."""
    for chunk in chunk_by_size(
        blocks, lambda block: len(block.labels), size_in_blocks * BLOCK_ROWS
    ):
        yield BinnedRows(
            *(
                np.concatenate(parts, axis=-1)
                for parts in zip(*(vars(block).values() for block in chunk))
            )
        )


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    """Combine batches into larger tables so that each model gets enough rows, even when there are many models."""
    return map(pa.Table.from_batches, chunk_by_size(batches, len, _MIN_BUFFERED_ROWS))


def _split_by_model(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    for batch in batches:
        if pa.types.is_list(batch["model"].type):
            models, rows = (
                pc.list_flatten(batch["model"]).to_numpy(),
                pc.list_parent_indices(batch["model"]).to_numpy(),
            )
        else:
            models, rows = batch["model"].to_numpy(), np.arange(len(batch))
        yield from (
            (model, batch.take(rows[models == model]))
            for model in np.unique(models).tolist()
        )
