"""Score texts with a log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The network predicts each *unit* from the previous two. The most frequent tokens each have their own unit. Every
other token maps to a class based on its first and last bytes, and gets a share of that unit's probability in
proportion to its corpus count. The network size is therefore fixed, while the token count table covers every token
and grows with the corpus. Tokens are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, log10, pmod, size, xxhash64

from basinrank.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    group_sums,
    mix64,
    run_offsets,
)
from basinrank.llm.frames import Batches, deduplicate_by_key, map_batches, text_bytes
from basinrank.llm.log_bilinear import Network, TrainingConfig
from basinrank.llm.text import Words
from basinrank.sources.scratch import checkpoint_as_table

SMOOTHING = 0.1
_NUM_CLASSES = 512
_END_TOKEN = 0
_BATCHES_PER_COUNT = 32


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``tokens`` and their ``counts``. The first ``word_units`` tokens each have their own unit."""

    tokens: pd.Index
    counts: np.ndarray
    word_units: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and its index in the lexicon, or -1 as the index if it is absent."""
        indices = self.tokens.get_indexer(tokens)
        is_word_unit = (indices >= 0) & (indices < self.word_units)
        return (
            np.where(
                is_word_unit, _NUM_CLASSES + indices, tokens & (_NUM_CLASSES - 1)
            ).astype(np.uint16),
            indices,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has one row per token, ``distinct`` is its row count and ``total`` its sum."""

    counts: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    class_totals: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Train on every token in ``docs``, preprocessed as in ``score``. Partitioning does not affect the model."""
        texts = deduplicate_by_key(docs.select("doc_id", text_bytes()))
        counts = map_batches(
            texts.select("text"), _count_tokens, "token long, count long"
        )
        counts = checkpoint_as_table(
            counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        class_stats = (
            counts.groupBy(pmod("token", _NUM_CLASSES))
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        lexicon = _build_lexicon(counts, config)

        # Reserve probability mass for one unseen token in every class.
        class_totals = np.full(_NUM_CLASSES, SMOOTHING)
        word_totals = lexicon.counts[: lexicon.word_units] + SMOOTHING
        for class_id, total, distinct in class_stats:
            class_totals[class_id] += total + SMOOTHING * distinct
        np.subtract.at(
            class_totals,
            lexicon.tokens[: lexicon.word_units].to_numpy() % _NUM_CLASSES,
            word_totals,
        )

        total, distinct = (sum(row[column] for row in class_stats) for column in (1, 2))
        network = Network.initial(np.concatenate((class_totals, word_totals)), config)
        return cls(
            counts,
            total,
            distinct,
            lexicon,
            class_totals,
            _train(network, texts, total, lexicon, config),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per document.

        Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. ``score`` is the
        model's log10 probability of the full text, and ``base_score`` is that of an add-0.1 unigram model.

        A null or empty text has only the end token. Rows with a null ``doc_id`` are dropped, duplicate ids are
        resolved by keeping the greatest text, and other columns are ignored. Very long texts are scored in full, in
        blocks. Empty input produces empty output. Only rare tokens are shuffled, which avoids hot keys.
        """
        kernel = partial(_score_texts, self.lexicon, self.class_totals, self.network)
        schema = "doc_id long, n_tokens long, log_counts double, log_rest double, rare array<long>"
        partial_scores = checkpoint_as_table(
            map_batches(
                deduplicate_by_key(docs.select("doc_id", text_bytes())), kernel, schema
            )
        )
        known_rare_tokens = partial_scores.select(
            "doc_id", explode("rare").alias("token")
        ).join(self.counts, "token")
        # The partial scores treat every rare token as unseen; correct them for tokens found in the count table.
        correction = F.sum(log10(1 + col("count") / SMOOTHING))
        corrections = known_rare_tokens.groupBy("doc_id").agg(
            F.count("*").alias("known"), correction.alias("gain")
        )
        joined = (
            partial_scores.withColumn("rare", size("rare"))
            .join(corrections, "doc_id", "left")
            .fillna(0, ["known", "gain"])
        )
        n_tokens = col("n_tokens")
        score = col("log_rest") + col("gain")
        log_total = math.log10(self.total + SMOOTHING * (self.distinct + 1))
        return joined.select(
            "doc_id",
            "n_tokens",
            (n_tokens - col("rare") + col("known")).alias("n_known"),
            (col("log_counts") + col("gain") - n_tokens * log_total).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, whose low bits encode the class, and the offsets of each text."""
    words = Words.of([text.lower() for text in texts])
    data = np.frombuffer(words.data, np.uint8)
    affix_bytes = np.zeros((len(words.starts), 8), np.uint8)
    for column, positions in enumerate(
        (words.starts, np.minimum(words.starts + 1, words.ends - 1), words.ends - 1)
    ):
        affix_bytes[:, column] = data[positions]
    class_mask = np.uint64(_NUM_CLASSES - 1)
    tokens = (
        words.hashes() & ~class_mask
        | mix64(affix_bytes.view("<u8").ravel()) & class_mask
    )
    return np.insert(
        tokens.view(np.int64), words.bounds[1:], _END_TOKEN
    ), counts_to_offsets(words.counts + 1)


def _count_tokens(batches: Batches) -> Iterator[tuple]:
    while token_arrays := [
        _tokenize(batch["text"].to_pylist())[0]
        for batch in islice(batches, _BATCHES_PER_COUNT)
    ]:
        tokens = np.concatenate(token_arrays)
        tokens.sort()
        offsets = run_offsets(tokens)
        yield tokens[offsets[:-1]], np.diff(offsets)


def _build_lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    """Collect the most frequent tokens. Prefilter with a histogram-based cutoff so that tasks emit few extra rows."""
    histogram = counts.groupBy("count").agg(F.count("*"))
    min_count = 0
    cumulative_tokens = 0
    for count, tokens in histogram.orderBy(desc("count")).take(config.frequent_tokens):
        min_count = count
        cumulative_tokens = cumulative_tokens + tokens
        if cumulative_tokens >= config.frequent_tokens:
            break
    top_tokens = (
        counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(config.frequent_tokens)
    )
    tokens, frequencies = (column.to_numpy() for column in top_tokens.toArrow().columns)
    return Lexicon(pd.Index(tokens), frequencies, min(config.word_units, len(tokens)))


def _train(
    network: Network,
    texts: DataFrame,
    n_tokens: int,
    lexicon: Lexicon,
    config: TrainingConfig,
) -> Network:
    """Train by iterative parameter mixing (McDonald et al., 2010), averaging shard models weighted by token count."""

    def encode(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            hashes, offsets = _tokenize(batch["text"].to_pylist())
            yield batch["doc_id"], [
                units.tobytes()
                for units in np.split(lexicon.look_up(hashes)[0], offsets[1:-1])
            ]

    n_shards = config.phases * max(
        math.ceil(n_tokens / config.phases / config.shard_tokens), 1
    )
    encoded = map_batches(texts, encode, "doc_id long, units binary")
    encoded = encoded.withColumn("shard", pmod(xxhash64("doc_id"), n_shards))
    encoded = checkpoint_as_table(
        encoded.withColumn("phase", col("shard") % config.phases), "phase"
    )
    for phase in range(config.phases):
        train_shard = _make_shard_trainer(
            network, config, config.learning_rate / (phase + 1)
        )
        shard_models = encoded.where(col("phase") == phase).groupBy("shard")
        shard_models = shard_models.applyInArrow(
            train_shard, "place int, value float, tokens double"
        )
        weighted_mean = F.sum(col("value") * col("tokens")) / F.sum("tokens")
        averaged_params = (
            shard_models.groupBy("place")
            .agg(weighted_mean.cast("float").alias("value"))
            .toArrow()
        )
        if averaged_params.num_rows:
            network = replace(
                network, parameters=averaged_params.sort_by("place")["value"].to_numpy()
            )
    return network


def _make_shard_trainer(
    network: Network, config: TrainingConfig, learning_rate: float
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(shard: pa.Table) -> pa.Table:
        texts = shard.sort_by("doc_id")["units"].to_pylist()
        units = np.frombuffer(b"".join(texts), np.uint16)
        contexts = network.contexts(
            units, counts_to_offsets([len(text) // units.itemsize for text in texts])
        )
        params = network.trained(contexts, units, config, learning_rate)
        param_indices = np.arange(len(params), dtype=np.int32)
        return pa.table(
            {
                "place": param_indices,
                "value": params,
                "tokens": np.full(len(params), float(len(units))),
            }
        )

    return train_shard


def _score_texts(
    lexicon: Lexicon, class_totals: np.ndarray, network: Network, batches: Batches
) -> Iterator[tuple]:
    """Yield each text's partial scores, treating its rare tokens as unseen, along with those tokens."""
    get_log_normalisers = cache(network.log_normalisers)
    log_counts = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)
    log_totals = np.log10(class_totals)
    for batch in batches:
        tokens, offsets = _tokenize(batch["text"].to_pylist())
        units, indices = lexicon.look_up(tokens)
        unit_log_probs = network.log_probabilities(
            network.contexts(units, offsets), units, get_log_normalisers()
        ) / math.log(10)
        within_unit_log_probs = np.where(
            units < _NUM_CLASSES,
            log_counts[indices] - log_totals[units % _NUM_CLASSES],
            0.0,
        )
        rare_tokens = to_list_array(
            tokens[indices < 0], counts_to_offsets(group_sums(indices < 0, offsets))
        )
        partial_sums = (
            group_sums(terms, offsets)
            for terms in (log_counts[indices], unit_log_probs + within_unit_log_probs)
        )
        yield batch["doc_id"], np.diff(offsets), *partial_sums, rare_tokens
