"""Score document quality with hierarchical empirical Bayes.

A classifier scores each text independently, but quality also depends on the site: a path's quality varies around
its host's mean, and a host's around the corpus mean. Both variances are estimated from grouped sums, and a
document's score combines its own evidence with the posterior of its path. Estimates for sites with few documents
are shrunk towards the parent level.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
)

from basinrank.functions.numeric import clip, fill_null
from basinrank.llm.arrays import (
    group_sums,
    matrix_to_list_array,
    rolling_reduce,
    sorted_unique,
)
from basinrank.llm.frames import Batches, with_text_batch_columns, map_batches
from basinrank.llm.linear import fit_logistic, select_labelled_texts
from basinrank.llm.text import Characters, Words, windows
from basinrank.operators.lookup import join_skewed
from basinrank.sources.scratch import checkpoint_as_table

_NUM_CHARACTER_KINDS = 8
_NUM_FEATURES = 2 * (_NUM_CHARACTER_KINDS + 9)
_TEXT_BITS = 20
# Bound the site prior away from 0 and 1 so that a document's own evidence can always outweigh it.
_MIN_PRIOR = 0.01
_MIN_VARIANCE = 1e-6


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without ``www.``, or null if the URL is malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of the URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on surface features: character classes, word lengths, line statistics and repetition."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str = "quality", penalty: float = 1.0
    ) -> QualityClassifier:
        """Fit on all rows labelled 0 or 1 (good). If either class is missing, the model predicts the base rate."""

        def extract_features(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                yield batch["label"], matrix_to_list_array(
                    _extract_surface_features(batch["text"].to_pylist())
                )

        features = map_batches(
            select_labelled_texts(train_df, label_col),
            extract_features,
            "label int, features array<double>",
        )
        vectors = features.withColumn("features", array_to_vector("features"))
        return cls(*fit_logistic(vectors, _NUM_FEATURES, penalty, standardise=True))

    def with_log_odds(self, docs: DataFrame) -> DataFrame:
        """Add the ``log_odds`` that each full text is good. A null text is treated as empty."""
        weights, intercept = self.weights, self.intercept

        def score_batches(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                yield (
                    _extract_surface_features(batch["text"].to_pylist()) @ weights
                    + intercept,
                )

        return with_text_batch_columns(docs, score_batches, "log_odds double")


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    label: Column | None = None,
) -> DataFrame:
    """Score each document by combining its classifier score with the posterior of its site.

    Returns ``doc_id``, ``host``, ``path``, ``text_score``, ``host_score``, ``path_score``, ``score`` and ``kept``.

    Each document contributes one observation (``vote``) to its site: its ``label`` if present, otherwise its
    ``text_score``. The host and path posterior means are leave-one-out, so a document's own observation is not
    counted twice. ``score`` is the text's probability with the path posterior replacing the corpus mean as the
    prior, and ``kept`` is true when ``score`` is at least 0.5.

    A null text, host or path is treated as empty. Every row is scored and contributes an observation, even with a
    null or duplicate ``doc_id``. Long texts are not truncated, other columns are ignored, and empty input gives
    empty output. Only per-site aggregates are shuffled, and joins on large sites are salted to handle skew.
    """
    known_label = lit(None) if label is None else label
    site_cols = [
        fill_null(column.cast("string"), "").alias(name)
        for name, column in (("host", host), ("path", path))
    ]
    scored = classifier.with_log_odds(
        docs.select(
            "doc_id", "text", *site_cols, known_label.cast("double").alias("vote")
        )
    )
    scored = checkpoint_as_table(
        scored.drop("text").withColumn(
            "vote", coalesce("vote", _sigmoid(col("log_odds")))
        )
    )
    agg_exprs = [
        count("*").alias("n"),
        F.sum("vote").alias("total"),
        F.sum(col("vote") ** 2).alias("squares"),
    ]
    path_stats = checkpoint_as_table(scored.groupBy("host", "path").agg(*agg_exprs))
    prior = SitePrior.estimate(path_stats)

    n, total = col("n"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum(n * prior.vote_weight(n)).alias("host_weight"),
        F.sum(total * prior.vote_weight(n)).alias("host_total"),
    )
    joined = join_skewed(
        scored,
        join_skewed(path_stats, host_stats, ["host"], "paths"),
        ["host", "path"],
        "n",
    )

    loo_count = n - 1
    loo_total = total - col("vote")
    host_weight = (
        col("host_weight")
        - n * prior.vote_weight(n)
        + loo_count * prior.vote_weight(loo_count)
    )
    host_total = (
        col("host_total")
        - total * prior.vote_weight(n)
        + loo_total * prior.vote_weight(loo_count)
    )
    host_score = (prior.mean + prior.host_variance * host_total) / (
        1 + prior.host_variance * host_weight
    )
    path_score = (
        prior.vote_variance * host_score + prior.path_variance * loo_total
    ) * prior.vote_weight(loo_count)
    score = _sigmoid(
        col("log_odds") + _clipped_logit(path_score) - _clipped_logit(lit(prior.mean))
    )
    return joined.select(
        "doc_id",
        "host",
        "path",
        _sigmoid(col("log_odds")).alias("text_score"),
        clip(host_score, 0.0, 1.0).alias("host_score"),
        clip(path_score, 0.0, 1.0).alias("path_score"),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


@dataclass(frozen=True)
class SitePrior:
    """The corpus mean and the variance components: between hosts, between paths of a host, and within a path."""

    mean: float
    host_variance: float
    path_variance: float
    vote_variance: float

    @classmethod
    def estimate(cls, path_stats: DataFrame) -> SitePrior:
        """Estimate the prior by nested ANOVA (method of moments) from each path's ``n``, ``total`` and ``squares``.

        A level that varies no more than expected by chance gets variance 0 and therefore has no effect.
        """
        n, total = col("n"), col("total")
        host_stats = path_stats.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
            count("*").alias("paths"),
            F.sum(total**2 / n).alias("by_path"),
            F.sum(n**2).alias("path_pairs"),
        )
        sums = host_stats.agg(
            *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
            count("*").alias("hosts"),
            F.sum(total**2 / n).alias("by_host"),
            F.sum(n**2).alias("host_pairs"),
            F.sum(col("path_pairs") / n).alias("path_size"),
        ).first()
        if not sums.hosts:
            return cls(0.5, 0.0, 0.0, _MIN_VARIANCE)

        def variance(sum_squares: float, dof: float, default: float = 0.0) -> float:
            return max(sum_squares / dof, 0.0) if dof > 0.5 else default

        mean = sums.total / sums.n
        vote_var = variance(
            sums.squares - sums.by_path, sums.n - sums.paths, default=mean * (1 - mean)
        )
        path_var = variance(
            sums.by_path - sums.by_host - (sums.paths - sums.hosts) * vote_var,
            sums.n - sums.path_size,
        )
        expected_noise = (sums.hosts - 1) * vote_var + (
            sums.path_size - sums.path_pairs / sums.n
        ) * path_var
        host_var = variance(
            sums.by_host - sums.total * mean - expected_noise,
            sums.n - sums.host_pairs / sums.n,
        )
        return cls(mean, host_var, path_var, max(vote_var, _MIN_VARIANCE))

    def vote_weight(self, path_count: Column) -> Column:
        """Return an observation's weight in the host estimate, given its path's size. Large paths are downweighted."""
        return 1 / (self.vote_variance + self.path_variance * path_count)


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(0.5 * log_odds)


def _clipped_logit(probability: Column) -> Column:
    return 2 * atanh(
        2 * least(greatest(probability, lit(_MIN_PRIOR)), lit(1 - _MIN_PRIOR)) - 1
    )


def _extract_surface_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return language-agnostic features in [0, 1] and their square roots, which emphasise small fractions."""
    char_fractions = _character_kind_fractions(Characters.of(texts))
    words = Words.of([text.lower() for text in texts])
    lengths = words.ends - words.starts
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    features = np.column_stack(
        [
            *char_fractions,
            n_words**-0.5,
            group_sums(lengths == 1, words.bounds) / n_words,
            group_sums(lengths <= 3, words.bounds) / n_words,
            group_sums(lengths > 20, words.bounds) / n_words,
            _duplicate_ngram_fraction(hashes, words.bounds, 1),
            _duplicate_ngram_fraction(hashes, words.bounds, 4),
            np.array([_line_features(text) for text in texts]),
        ]
    )
    return np.hstack((features, np.sqrt(features)))


def _character_kind_fractions(characters: Characters) -> list[np.ndarray]:
    kinds = characters.translate(_character_kind, np.uint8)
    sizes = np.diff(characters.bounds)
    return [
        group_sums(kinds == kind, characters.bounds) / sizes
        for kind in range(_NUM_CHARACTER_KINDS)
    ]


def _character_kind(character: str) -> int:
    """Classify as uppercase, other letter, digit, whitespace, common punctuation, ``!?``, other symbol, or other."""
    category = unicodedata.category(character)
    conditions = (
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        character.isspace(),
    )
    return (
        *conditions,
        character in ".,;:'\"()-",
        character in "!?",
        category[0] in "PS",
        True,
    ).index(True)


def _duplicate_ngram_fraction(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    text_idx, starts = windows(bounds, ngram_size)
    distinct = sorted_unique(
        rolling_reduce(hashes, ngram_size)[starts].view(np.int64) << _TEXT_BITS
        | text_idx
    ) & (2**_TEXT_BITS - 1)
    counts = np.bincount(text_idx, minlength=len(bounds) - 1)
    return (counts - np.bincount(distinct, minlength=len(counts))) / np.maximum(
        counts, 1
    )


def _line_features(text: bytes) -> tuple[float, float, float]:
    """Return lines per byte, the fraction of duplicate lines, and the fraction of lines that end a sentence."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line] or [b""]
    n_sentence_ends = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
    return (
        len(lines) / (len(text) + 1),
        1 - len(set(lines)) / len(lines),
        n_sentence_ends / len(lines),
    )
