"""Two-stage language identification: predict the family, then the language within that family.

Each stage combines one-vs-one linear support vector machines (SVMs) over character n-grams. An SVM trained on
only two related languages can focus on the features that distinguish them.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    pmod,
    row_number,
    xxhash64,
)

from basinrank.errors import SummaryTooLargeError
from basinrank.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    counts_to_offsets,
    group_sums,
    matrix_to_list_array,
    sigmoid,
    sorted_unique,
)
from basinrank.llm.frames import (
    Batches,
    with_text_batch_columns,
    map_batches,
    text_bytes,
)
from basinrank.llm.text import Characters, hashed_ngrams, lower_code
from basinrank.sources.scratch import checkpoint_as_table
from basinrank.sources.summaries import collect_summary, create_summary_df

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
# Caps the SVM weights at 32 MB.
MAX_SVMS = 2048

_NGRAM_ORDERS = (1, 2, 3)
_HASH_BITS = 12
_NUM_FEATURES = 2**_HASH_BITS
_SVM_COST = 10.0
_EPOCHS = 12
# Oversample so that the chance of sampling no texts for a language is negligible, even for small sample sizes.
_EXTRA_SAMPLES = 50
# Minimum fraction of a language's texts that must contain a letter, to exclude letters from a few mislabelled texts.
_MIN_LETTER_SHARE = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the languages by family, their ``letters``, and SVM weights in ``_one_vs_one_pairs`` order."""

    families: dict[str, list[str]]
    letters: list[int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str = "lang",
        families: Mapping[str, Sequence[str]] = FAMILIES,
        max_examples: int = 1500,
    ) -> LanguageIdentifier:
        """Train on the ``examples`` that have a non-null ``label_col`` and a ``text`` containing letters.

        Each SVM is fitted in its own task, on at most ``max_examples`` distinct, untruncated texts per class.
        Texts are sampled by hash, so the model does not depend on the partitioning.
        """
        spark = examples.sparkSession
        examples = examples.select(
            "text",
            col(label_col).cast("string").alias("lang"),
            xxhash64("text").alias("lot"),
        )
        examples = examples.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        text_counts = dict(
            collect_summary(
                examples.groupBy("lang").agg(count_distinct("lot")),
                "languages",
                MAX_SVMS,
            )
        )
        family_by_language = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        learned = defaultdict(list)
        for language in sorted(text_counts):
            learned[family_by_language.get(language, language)].append(language)
        if (
            sum(math.comb(len(classes), 2) for classes in (learned, *learned.values()))
            > MAX_SVMS
        ):
            raise SummaryTooLargeError(
                f"These languages need over {MAX_SVMS:,} machines; put more into families"
            )
        svm_assignments = [
            (svm_id, language, sign, max(max_examples // len(class_languages), 1))
            for svm_id, class_pair in enumerate(_one_vs_one_pairs(learned))
            for class_languages, sign in zip(class_pair, (1.0, -1.0))
            for language in class_languages
        ]
        sample = checkpoint_as_table(
            _sample_per_language(examples, text_counts, max_examples)
        )
        if not svm_assignments:
            return cls(
                dict(learned),
                _common_letters(sample),
                np.empty((0, _NUM_FEATURES), np.float32),
            )

        svm_assignments = create_summary_df(
            spark, svm_assignments, "machine int, lang string, sign double, quota int"
        )
        training_rows = sample.drop("letters").join(broadcast(svm_assignments), "lang")
        rows_by_svm = training_rows.filter(col("rank") <= col("quota")).groupBy(
            "machine"
        )
        fitted_svms = rows_by_svm.applyInArrow(
            _fit_svm, "machine int, weights array<float>"
        ).toArrow()
        return cls(
            dict(learned),
            _common_letters(sample),
            list_array_to_matrix(fitted_svms.sort_by("machine")["weights"]),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1), ``family`` and ``known_share``, based only on each row's full text.

        The score is P(family) * P(language | family), so it is only relative to the trained languages.
        ``known_share`` is the fraction of the text's letters used by those languages, which reveals unknown scripts.

        Ties are broken by name order. Null texts, texts without letters, and all texts if the model is empty, get
        ``und`` with score 0. Very long texts are processed in blocks. There is no shuffle and all rows are kept,
        including duplicates. Existing columns with these four names are replaced. Empty input produces empty output.
        """
        kernel = partial(_predict_languages, self.families, self.letters, self.weights)
        return with_text_batch_columns(
            docs,
            kernel,
            "lang_pred string, score double, family string, known_share double",
        )


def _predict_languages(
    learned: Mapping[str, list[str]],
    letters: list[int],
    weights: np.ndarray,
    batches: Batches,
) -> Iterator[tuple]:
    is_known = np.zeros(sys.maxunicode + 1, bool)
    is_known[letters] = True
    svm_counts = [
        math.comb(len(classes), 2) for classes in (learned, *learned.values())
    ]
    family_weights, *language_weights = np.split(
        weights, counts_to_offsets(svm_counts)[1:-1]
    )
    for batch in batches:
        languages, families = np.full((2, batch.num_rows), UNDETERMINED, object)
        scores, known_shares = np.zeros((2, batch.num_rows))
        if learned:
            codes, offsets = _extract_letter_codes(batch["text"].to_pylist())
            features = _ngram_profiles(codes, offsets)
            n_letters = group_sums(codes != 0, offsets)
            known_shares = group_sums(is_known[codes], offsets) / np.maximum(
                n_letters, 1
            )
            family_preds, family_scores = _couple_pairwise_log_odds(
                features @ family_weights.T, len(learned)
            )
            for family_index, (family, members) in enumerate(learned.items()):
                rows = np.flatnonzero((n_letters > 0) & (family_preds == family_index))
                language_preds, language_scores = _couple_pairwise_log_odds(
                    features[rows] @ language_weights[family_index].T, len(members)
                )
                languages[rows], families[rows] = (
                    np.array(members, object)[language_preds],
                    family,
                )
                scores[rows] = family_scores[rows] * language_scores
        yield languages, scores, families, known_shares


def _one_vs_one_pairs(
    families: Mapping[str, list[str]],
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield each SVM's positive and negative languages: all family pairs, then the pairs within each family."""
    yield from combinations(families.values(), 2)
    for languages in families.values():
        yield from combinations([[language] for language in languages], 2)


def _sample_per_language(
    examples: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample about ``2 * sample_size`` distinct texts per language, with ``profile``, ``letters`` and random ``rank``."""
    totals = broadcast(
        create_summary_df(
            examples.sparkSession, text_counts.items(), "lang string, total long"
        )
    )
    sample = examples.join(totals, "lang").filter(
        pmod("lot", "total") < 2 * sample_size + _EXTRA_SAMPLES
    )
    sample = sample.select("lang", "lot", text_bytes()).distinct()

    def extract_features(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            codes, offsets = _extract_letter_codes(batch["text"].to_pylist())
            profiles = _ngram_profiles(codes, offsets).astype(np.float16)
            letters = [
                sorted_unique(text_codes)[1:]
                for text_codes in np.split(codes, offsets[1:-1])
            ]
            letters = to_list_array(
                np.concatenate(letters), counts_to_offsets([*map(len, letters)])
            )
            yield batch["lang"], batch["lot"], [
                row.tobytes() for row in profiles
            ], letters

    profiles = map_batches(
        sample,
        extract_features,
        "lang string, lot long, profile binary, letters array<int>",
    )
    return profiles.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )


def _common_letters(sample: DataFrame) -> list[int]:
    """Return the code points of letters common in any language. The sample and result are both bounded in size."""
    weighted_texts = sample.select(
        "lang",
        "letters",
        (1 / count("*").over(Window.partitionBy("lang"))).alias("share"),
    )
    letter_groups = weighted_texts.withColumn("letter", explode("letters")).groupBy(
        "lang", "letter"
    )
    frequent_letters = letter_groups.agg(F.sum("share").alias("share")).filter(
        col("share") >= _MIN_LETTER_SHARE
    )
    return sorted(
        letter
        for (letter,) in collect_summary(
            frequent_letters.select("letter").distinct(), "letters"
        )
    )


def _extract_letter_codes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with 0 marking word boundaries, and the offsets of each text."""
    characters = Characters.of(texts)
    codes = characters.translate(
        lambda character: lower_code(character) if character.isalpha() else 0
    )
    keep_mask = codes != 0
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[characters.bounds[:-1]] = True
    return codes[keep_mask], counts_to_offsets(group_sums(keep_mask, characters.bounds))


def _ngram_profiles(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one unit vector per text, holding the square roots of its relative n-gram frequencies."""
    counts = np.zeros((len(offsets) - 1) * _NUM_FEATURES, np.int32)
    for keys in hashed_ngrams(codes, offsets, _NGRAM_ORDERS, _HASH_BITS):
        np.add.at(counts, keys, np.int32(1))
    counts = counts.reshape(-1, _NUM_FEATURES).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008), scaled to log-odds (Platt, 1999)."""
    examples = examples.sort_by([("lot", "ascending"), ("lang", "ascending")])
    features = np.frombuffer(
        b"".join(examples["profile"].to_pylist()), np.float16
    ).astype(np.float32)
    signed_features = (
        features.reshape(-1, _NUM_FEATURES)
        * examples["sign"].to_numpy().astype(np.float32)[:, None]
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(signed_features)
    ridge = 0.5 / _SVM_COST
    rng = np.random.default_rng(0)
    for row in np.concatenate(
        [rng.permutation(len(signed_features)) for _ in range(_EPOCHS)]
    ).tolist():
        gradient = float(signed_features[row] @ weights) - 1 + ridge * duals[row]
        if step := max(-gradient / (1 + ridge), -duals[row]):
            duals[row] += step
            weights += step * signed_features[row]

    slopes = np.geomspace(0.05, 20, 60)
    target = (len(signed_features) + 1) / (len(signed_features) + 2)
    margins = signed_features @ weights
    slope = slopes[
        np.abs((sigmoid(np.outer(slopes, margins)) - target) @ margins).argmin()
    ]
    return pa.table(
        [examples["machine"][:1], matrix_to_list_array(float(slope) * weights[None])],
        ["machine", "weights"],
    )


def _couple_pairwise_log_odds(
    log_odds: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted class and its probability, using pairwise coupling of log-odds (Price et al., 1994)."""
    first, second = np.triu_indices(n_classes, 1)
    log_odds_against = np.zeros((len(log_odds), n_classes, n_classes))
    log_odds_against[:, first, second], log_odds_against[:, second, first] = (
        -log_odds,
        log_odds,
    )
    probabilities = np.exp(-np.logaddexp.reduce(log_odds_against, axis=2))
    return probabilities.argmax(axis=1), probabilities.max(axis=1)
