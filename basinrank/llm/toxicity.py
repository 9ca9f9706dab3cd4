"""Score toxicity with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

This is the model of Wang and Manning (2012) with a logistic loss. Toxic texts are rare and false negatives cost more
than false positives, so class weights are balanced: a score is a probability under equal class priors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, count_if, log, sqrt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basinrank.llm.arrays import to_list_array, group_sums, sigmoid, sorted_unique
from basinrank.llm.frames import Batches, with_text_batch_columns, map_batches
from basinrank.llm.linear import fit_logistic, select_labelled_texts
from basinrank.llm.text import Characters, hashed_ngrams, lower_code
from basinrank.sources.scratch import checkpoint_as_table

_HASH_BITS = 22
_BUCKET_MASK = 2**_HASH_BITS - 1
# Each task emits one row per distinct n-gram, so it needs many texts for partial aggregation to pay off.
_TEXTS_PER_COUNT = 15_000


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-grams associated with toxic texts. A feature's value is its log-count ratio if present, else zero."""

    orders: Sequence[int]
    buckets: np.ndarray
    ratios: np.ndarray

    def present(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch with the sorted feature indices present in each text, and each text's offsets into them."""
        is_feature = np.zeros(2**_HASH_BITS, bool)
        bucket_to_index = np.zeros(2**_HASH_BITS, np.int32)
        is_feature[self.buckets], bucket_to_index[self.buckets] = True, np.arange(
            len(self.buckets)
        )
        for batch in batches:
            blocks = (
                sorted_unique(keys[is_feature.take(keys & _BUCKET_MASK)])
                for keys in _extract_ngrams(batch, self.orders)
            )
            keys = np.concatenate(list(blocks)).astype(np.int64)
            keys = sorted_unique(
                keys & ~_BUCKET_MASK | bucket_to_index[keys & _BUCKET_MASK]
            )
            yield batch, keys & _BUCKET_MASK, np.searchsorted(
                keys >> _HASH_BITS, np.arange(batch.num_rows + 1)
            )

    def vectors(self, batches: Batches) -> Iterator[tuple]:
        """Yield each example's label and its features as a sparse MLlib vector."""
        fields = list(to_arrow_type(VectorUDT.sqlType()))
        for batch, indices, bounds in self.present(batches):
            vector_type = np.zeros(batch.num_rows, np.int8)
            size = np.full(batch.num_rows, len(self.buckets), np.int32)
            arrays = [
                vector_type,
                size,
                to_list_array(indices, bounds),
                to_list_array(self.ratios[indices], bounds),
            ]
            arrays = [
                pa.array(array, field.type) for array, field in zip(arrays, fields)
            ]
            yield batch["label"], pa.StructArray.from_arrays(arrays, fields=fields)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic regression model on the scaled n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str = "toxic",
        orders: Sequence[int] = (4, 6, 8),
        min_ratio: float = 2.0,
        min_z_score: float = 3.5,
        penalty: float = 200.0,
    ) -> ToxicityClassifier:
        """Train on the full ``text`` of all ``examples`` whose ``label_col`` is 0 or 1.

        Selects n-grams that are at least ``min_ratio`` times as frequent in toxic texts as in clean ones, with a
        z-score of at least ``min_z_score``. Significance alone would admit tiny differences on large training sets.
        Hashing into four million buckets bounds the model size. If a class is missing, every text gets the base rate.
        """
        # Checkpoint first; otherwise the few coalesced counting tasks would scan the whole corpus for the examples.
        examples = checkpoint_as_table(select_labelled_texts(examples, label_col))
        class_counts = examples.agg(
            *(count_if(col("label") == value) for value in (0, 1))
        ).first()
        coalesced = examples.coalesce(
            max(math.ceil(sum(class_counts) / _TEXTS_PER_COUNT), 1)
        )
        counts = map_batches(
            coalesced,
            partial(_count_ngrams, orders),
            "bucket long, clean long, toxic long",
        )
        counts = counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
        is_informative = (col("ratio") >= math.log(min_ratio)) & (
            col("evidence") >= min_z_score
        )
        selected = (
            _log_count_ratios(counts, *class_counts)
            .where(is_informative)
            .drop("evidence")
            .toArrow()
            .sort_by("bucket")
        )
        features = NgramFeatures(
            tuple(orders), selected["bucket"].to_numpy(), selected["ratio"].to_numpy()
        )

        schema = StructType().add("label", "integer").add("features", VectorUDT())
        vectors = map_batches(examples, features.vectors, schema)
        return cls(
            features,
            *fit_logistic(
                vectors, selected.num_rows, penalty, standardise=False, balance=True
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= 0.5`` else 0.

        No shuffle is needed. Null texts are treated as empty and scored as having no features; very long texts are
        processed in blocks. All rows are preserved, including duplicates, and existing columns with these names are
        overwritten. Empty input gives empty output.
        """
        features = self.features
        scaled_weights = self.features.ratios * self.weights
        intercept = self.intercept

        def predict_probabilities(batches: Batches) -> Iterator[tuple]:
            for _, indices, bounds in features.present(batches):
                yield (
                    sigmoid(group_sums(scaled_weights[indices], bounds) + intercept),
                )

        scored = with_text_batch_columns(docs, predict_probabilities, "score double")
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_ngrams(
    batch: pa.RecordBatch, orders: Sequence[int]
) -> Iterator[np.ndarray]:
    characters = Characters.of(batch["text"].to_pylist())
    codes = characters.translate(
        lambda character: ord(" ") if character.isspace() else lower_code(character)
    )
    return hashed_ngrams(codes, characters.bounds, orders, _HASH_BITS)


def _count_ngrams(orders: Sequence[int], batches: Batches) -> Iterator[tuple]:
    """Count each n-gram's document frequency in the clean and toxic texts of this partition."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        keys = sorted_unique(
            np.concatenate(
                [sorted_unique(block) for block in _extract_ngrams(batch, orders)]
            )
        ).astype(np.int64)
        labels = batch["label"].to_numpy()[keys >> _HASH_BITS]
        np.add.at(
            counts.ravel(), labels << _HASH_BITS | keys & _BUCKET_MASK, np.int32(1)
        )
    nonzero_buckets = np.flatnonzero(counts[0] | counts[1])
    yield nonzero_buckets, *counts[:, nonzero_buckets]


def _log_count_ratios(counts: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Return each n-gram's smoothed log ``ratio`` of toxic to clean document rates, and its z-score as ``evidence``."""
    n_total = max(n_clean + n_toxic, 1)
    overall_rate = (col("clean") + col("toxic")) / n_total
    # Smooth by adding one pseudo-document per class that contains the n-gram at the overall rate.
    clean_rate = (col("clean") + overall_rate) / (n_clean + 1)
    toxic_rate = (col("toxic") + overall_rate) / (n_toxic + 1)
    # Cohen's h: after the arcsine transform, the standard error of a proportion depends only on the sample size.
    effect_size = 2 * F.abs(asin(sqrt(toxic_rate)) - asin(sqrt(clean_rate)))
    z_score = effect_size * (n_clean * n_toxic / n_total) ** 0.5
    return counts.select(
        "bucket", log(toxic_rate / clean_rate).alias("ratio"), z_score.alias("evidence")
    )
