"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Texts are normalized to *templates*: lowercase tokens with typed placeholders (slots) for numbers, names and units.
Token windows (n-grams) of the templates are hash-joined. An aligned document and item match for as long as their
slot values map one-to-one: an item that mentions Ann, Bob and Ann again does not match a text about three people.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_sort,
    arrays_overlap,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from basinrank.llm.arrays import to_list_array, counts_to_offsets, chain, rolling_reduce
from basinrank.llm.frames import Batches, deduplicate_by_key, map_batches, text_bytes
from basinrank.llm.text import Characters, hash_spans, lower_code, windows
from basinrank.operators.lookup import join_sparse, join_skewed
from basinrank.sources.scratch import checkpoint_as_table

# English number and unit words. A unit word is only treated as a unit when it follows a number.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half"""
UNIT_WORDS = """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees watt watts volt volts joule joules"""

_GAP, _WORD, _NAME, _NUMBER, _UNIT, _IDEOGRAPH, _POINT = range(7)
_MAX_FILTER_WORDS = 2**21
# Windows that occur more often than this in the benchmark are treated as boilerplate.
_COMMON_WINDOW_THRESHOLD = 8
_WINDOW_KEY = ["key", "with_names", "width"]
_WINDOWS_SCHEMA = "owner long, key long, with_names boolean, place long, width long, slots array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for deciding that a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` tokens of the item, or all of a shorter item.
    Items with fewer than ``min_item_tokens`` tokens are treated as common phrases and never match. A window with
    fewer than ``min_words`` ordinary words must also match on its slot values.

    A window with the item's original slot values, or with no slots, always counts. Substituted values count up to
    the first binding that conflicts with an earlier one. Quantities can be equal by chance, so one conflict between
    them is tolerated, or more while the share of consistent bindings so far is at least ``min_consistency``.
    Later text never invalidates a match.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_words: int = 3
    min_consistency: float = 0.8
    number_words: str = NUMBER_WORDS
    unit_words: str = UNIT_WORDS


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair: ``doc_id``, ``item_id``, ``matched_tokens``, ``reparameterised``.

    ``benchmark`` has ``item_id`` and ``text``; items with identical text are deduplicated to the smallest id.
    Matching ignores case, punctuation and whitespace. Null or empty texts and empty tables produce no matches, and
    long texts are never truncated. Rows with a null ``doc_id`` are dropped, duplicate ids keep the lexicographically
    greatest text, and other columns are ignored.

    A bounded-size Bloom filter discards nearly all corpus windows before they are materialized as rows.
    """
    return _find_matches(
        deduplicate_by_key(docs.select("doc_id", "text")), benchmark, matching
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the ``find_benchmark_matches`` columns for the longest match.

    Uses the same rules as ``find_benchmark_matches``. Ties are broken by the smallest item id, and existing
    columns with the same names are overwritten.
    """
    docs = deduplicate_by_key(docs)
    longest_match = min_by(
        struct("item_id", "matched_tokens", "reparameterised"),
        struct(-col("matched_tokens"), "item_id"),
    )
    matches = (
        _find_matches(docs, benchmark, matching)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), longest_match.alias("best"))
    )
    matches = checkpoint_as_table(
        matches.select("doc_id", lit(True).alias("contaminated"), "n_items", "best.*")
    )
    flagged = join_sparse(docs.drop(*matches.columns[1:]), matches, ["doc_id"], "left")
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "matched_tokens": 0,
        "reparameterised": False,
    }
    return flagged.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_matches``, preserving all columns."""
    docs = deduplicate_by_key(docs)
    contaminated_ids = (
        _find_matches(docs, benchmark, matching).select("doc_id").distinct()
    )
    return join_sparse(
        docs, checkpoint_as_table(contaminated_ids), ["doc_id"], "left_anti"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = benchmark.groupBy(text_bytes()).agg(F.min("item_id").alias("item_id"))
    items = checkpoint_as_table(items.withColumn("owner", xxhash64("text")))
    item_schema = f"{_WINDOWS_SCHEMA}, item_tokens long, bits long"
    item_windows = checkpoint_as_table(
        map_batches(items, partial(_item_windows, matching), item_schema)
    )
    num_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    bloom_size = min(2 ** (4 * num_windows).bit_length(), _MAX_FILTER_WORDS)
    bloom = (
        item_windows.groupBy(pmod("key", bloom_size).alias("word"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )

    probe = partial(_document_windows, matching, sorted(widths), bloom_size, bloom)
    candidates = map_batches(
        docs.select(col("doc_id").alias("owner"), text_bytes()), probe, _WINDOWS_SCHEMA
    )
    benchmark_windows = item_windows.withColumnsRenamed(
        {"owner": "item", "place": "item_place", "slots": "item_slots"}
    )
    hits = _join_matching_windows(
        candidates.withColumnRenamed("owner", "doc_id"),
        benchmark_windows.drop("bits"),
        matching,
    )
    matches = checkpoint_as_table(_aggregate_consistent_matches(hits, matching))
    item_ids = items.select(col("owner").alias("item"), "item_id")
    return join_skewed(matches, item_ids, ["item"]).select(
        "doc_id", "item_id", "matched_tokens", "reparameterised"
    )


def _required_tokens(matching: MatchConfig) -> Column:
    return least("item_tokens", lit(matching.min_tokens))


def _join_matching_windows(
    candidates: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join equal document and item windows for all document-item pairs that could match.

    A boilerplate window would cross-join every item and document that contain it, so it is only compared for
    candidate pairs found through the item's other windows (prefix filtering, Chaudhuri et al., 2006). If the
    benchmark is too large to broadcast, hot keys (windows or items shared by many documents) use a salted join.
    """
    candidates = checkpoint_as_table(candidates)
    common_windows = (
        item_windows.groupBy(*_WINDOW_KEY)
        .agg(count("*").alias("uses"))
        .where(col("uses") > _COMMON_WINDOW_THRESHOLD)
    )
    if common_windows.isEmpty():
        return join_skewed(candidates, item_windows, _WINDOW_KEY)
    item_windows = checkpoint_as_table(
        _flag_deferred_windows(
            join_skewed(item_windows, common_windows, _WINDOW_KEY, "uses", "left"),
            matching,
        )
    )
    hits = join_skewed(candidates, item_windows.where(~col("deferred")), _WINDOW_KEY)
    candidate_pairs = hits.select("doc_id", "item", "with_names").distinct()
    deferred_windows = join_skewed(
        candidate_pairs, item_windows.where("deferred"), ["item", "with_names"]
    )
    return hits.unionByName(deferred_windows.join(candidates, ["doc_id", *_WINDOW_KEY]))


def _flag_deferred_windows(item_windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Flag the boilerplate windows in each item's highest-frequency span as deferred.

    The span is too short to match on its own, so every match includes at least one non-deferred window.
    """
    by_item = Window.partitionBy("item", "with_names")
    position = col("item_place")
    span_frame = by_item.orderBy(position).rangeBetween(
        0, max(matching.min_tokens - matching.window - 1, 0)
    )
    scored = item_windows.withColumn("stretch_uses", F.sum("uses").over(span_frame))
    span_start = F.max(struct("stretch_uses", position)).over(by_item)["item_place"]
    in_span = (position >= span_start) & (
        position + col("width") - span_start < _required_tokens(matching)
    )
    return scored.withColumn("deferred", col("uses").isNotNull() & in_span).drop(
        "uses", "stretch_uses"
    )


def _aggregate_consistent_matches(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Aggregate window hits into document-item matches. The size of collected arrays is bounded by item length."""
    pair_keys = ["doc_id", "item", "with_names", "item_tokens"]
    alignment_offset = col("place") - col("item_place")
    bindings = zip_with(
        "item_slots",
        "slots",
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    sorted_windows = array_sort(
        collect_list(struct("item_place", "width", bindings.alias("fillings")))
    )
    # Windows with the same offset between item and document belong to the same occurrence.
    occurrences = (
        hits.repartition("doc_id", "item")
        .groupBy(*pair_keys, alignment_offset)
        .agg(sorted_windows.alias("windows"))
    )
    occurrences = occurrences.withColumn(
        "seen", array_distinct(flatten("windows.fillings"))
    )
    validated = occurrences.withColumn(
        "rejected", _rejected_slot_bindings(col("seen"), matching)
    )

    has_substitution = exists(
        "fillings", lambda binding: binding["old"] != binding["new"]
    )
    valid_windows = validated.select(*pair_keys, "rejected", inline("windows"))
    valid_windows = valid_windows.where(
        ~(has_substitution & arrays_overlap("fillings", "rejected"))
    )
    covered_positions = flatten(
        collect_set(sequence("item_place", col("item_place") + col("width") - 1))
    )
    matches = valid_windows.groupBy(*pair_keys).agg(
        F.size(array_distinct(covered_positions)).cast("long").alias("matched_tokens"),
        bool_or(has_substitution).alias("reparameterised"),
    )
    valid_matches = matches.where(col("matched_tokens") >= _required_tokens(matching))
    return valid_matches.groupBy("doc_id", "item").agg(
        F.max("matched_tokens").alias("matched_tokens"),
        max_by("reparameterised", struct("matched_tokens", ~col("with_names"))).alias(
            "reparameterised"
        ),
    )


def _rejected_slot_bindings(bindings: Column, matching: MatchConfig) -> Column:
    """Return an occurrence's ordered, distinct slot bindings from the first conflict that exceeds tolerance onward."""

    def is_conflict(index: Column) -> Column:
        return (
            least(
                *(
                    array_position(bindings[side], bindings[index][side])
                    for side in ("old", "new")
                )
            )
            <= index
        )

    def exceeds_tolerance(index: Column, prior_conflicts: Column) -> Column:
        is_name = bindings[index]["old"].bitwiseAND(1) == 1
        return is_name | (
            (prior_conflicts > 0)
            & (index - prior_conflicts < matching.min_consistency * (index + 1))
        )

    conflicts = F.filter(transform(bindings, lambda _, index: index), is_conflict)
    first_rejected = coalesce(
        get(F.filter(conflicts, exceeds_tolerance), 0), F.size(bindings)
    )
    return F.slice(bindings, first_rejected + 1, F.size(bindings))


def _item_windows(matching: MatchConfig, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for template in _build_templates(batch["text"].to_pylist(), matching):
            token_counts = np.diff(template.bounds)
            widths = np.where(
                token_counts < matching.min_item_tokens,
                0,
                np.minimum(token_counts, matching.window),
            )
            for width in set(widths.tolist()) - {0}:
                text_idx, starts = windows(template.bounds, width)
                text_idx, starts = (
                    text_idx[widths[text_idx] == width],
                    starts[widths[text_idx] == width],
                )
                keys = template.keys(width, matching.min_words)[starts]
                columns = template.rows(batch["owner"], text_idx, starts, keys, width)
                yield *columns, token_counts[text_idx], _bloom_filter_bits(keys).view(
                    np.int64
                )


def _document_windows(
    matching: MatchConfig,
    widths: Sequence[int],
    size: int,
    bloom: pa.Table,
    batches: Batches,
) -> Iterator[tuple]:
    bloom_words = np.zeros(size, np.uint64)
    bloom_words[bloom["word"].to_numpy()] = bloom["bits"].to_numpy().view(np.uint64)
    for batch in batches:
        for template in _build_templates(batch["text"].to_pylist(), matching):
            for width in widths:
                keys = template.keys(width, matching.min_words)
                bits = _bloom_filter_bits(keys)
                starts = np.flatnonzero(
                    bloom_words.take(keys.view(np.int64) & (size - 1)) & bits == bits
                )
                text_idx = np.searchsorted(template.bounds, starts, "right") - 1
                in_bounds = starts + width <= template.bounds[text_idx + 1]
                yield template.rows(
                    batch["owner"],
                    text_idx[in_bounds],
                    starts[in_bounds],
                    keys[starts[in_bounds]],
                    width,
                )


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    """Return the mask of the three bits that each key sets in its Bloom filter word."""
    one = np.uint64(1)
    return one << (keys >> 58) | one << (keys >> 52 & 63) | one << (keys >> 46 & 63)


@dataclass(frozen=True)
class _Template:
    """A tokenized batch: the hash and kind of each token, and the token offsets of each text."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    with_names: bool

    @classmethod
    def of(
        cls,
        values: np.ndarray,
        kinds: np.ndarray,
        offsets: np.ndarray,
        with_names: bool,
    ) -> _Template:
        """Build a template, merging adjacent slots of the same kind, such as "Mary Ann" or "twenty five"."""
        is_boundary = np.ones(len(kinds) + 1, bool)
        is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _WORD)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        continuations = np.flatnonzero(~is_boundary)
        merged = values[starts]
        slot_idx = np.searchsorted(starts, continuations) - 1
        np.add.at(
            merged,
            slot_idx,
            chain(
                values[continuations],
                (continuations - starts[slot_idx]).view(np.uint64),
            ),
        )
        return cls(merged, kinds[starts], np.searchsorted(starts, offsets), with_names)

    def keys(self, width: int, min_words: int) -> np.ndarray:
        """Hash the template window at each token, including slot values if it has fewer than ``min_words`` words."""
        is_word = self.kinds == _WORD
        keys = rolling_reduce(np.where(is_word, self.values, self.kinds), width)
        cumulative_words = counts_to_offsets(is_word)
        slot_heavy = np.flatnonzero(
            cumulative_words[width:] - cumulative_words[:-width] < min_words
        )
        for offset in range(width):
            keys[slot_heavy] = chain(keys[slot_heavy], self.values[slot_heavy + offset])
        return keys

    def rows(
        self,
        owners: pa.Array,
        text_idx: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray,
        width: int,
    ) -> tuple:
        """Build the ``_WINDOWS_SCHEMA`` columns for the windows at ``starts``. A slot's lowest bit flags a name."""
        token_idx = starts[:, None] + np.arange(width)
        is_slot = self.kinds[token_idx] != _WORD
        slot_values = self.values[token_idx[is_slot]] << 1 | (
            self.kinds[token_idx[is_slot]] == _NAME
        )
        slots = to_list_array(slot_values, counts_to_offsets(is_slot.sum(axis=1)))
        with_names = np.full(len(starts), self.with_names)
        widths = np.full(len(starts), width)
        return (
            owners.take(text_idx),
            keys.view(np.int64),
            with_names,
            starts - self.bounds[text_idx],
            widths,
            slots,
        )


def _build_templates(
    texts: Sequence[bytes], matching: MatchConfig
) -> tuple[_Template, _Template]:
    """Build two templates: one with capitalised words as name slots, and a case-insensitive one without name slots."""
    values, kinds, offsets = _tokenize(texts)
    vocab_hashes, _, (_, units_start, _) = _tokenize(
        [matching.number_words.encode(), matching.unit_words.encode()]
    )
    kinds[pd.Series(values).isin(vocab_hashes[:units_start]).to_numpy()] = _NUMBER
    after_number = np.setdiff1d(np.flatnonzero(kinds == _NUMBER) + 1, offsets)
    kinds[after_number[np.isin(values[after_number], vocab_hashes[units_start:])]] = (
        _UNIT
    )
    kinds_without_names = np.where(kinds == _NAME, _WORD, kinds)
    return _Template.of(values, kinds, offsets, True), _Template.of(
        values, kinds_without_names, offsets, False
    )


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words, numbers such as 1,234.5, unit symbols and single ideographs.

    Returns the token hashes, the token kinds and the token offsets of each text.
    """
    characters = Characters.of(texts)
    starts, ends, kinds = _token_spans(characters.translate(_character_kind, np.uint8))
    hashes = hash_spans(characters.translate(lower_code), starts, ends)
    return hashes, kinds, np.searchsorted(starts, characters.bounds)


def _token_spans(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the start, end and kind of each token from per-character kinds."""
    kinds[1:-1][
        (kinds[1:-1] == _POINT) & (kinds[:-2] == _NUMBER) & (kinds[2:] == _NUMBER)
    ] = _NUMBER
    is_capital = kinds == _NAME
    kinds = (kinds - is_capital * np.uint8(_NAME - _WORD)) * (kinds != _POINT)
    is_boundary = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _IDEOGRAPH)
    starts = np.flatnonzero(is_boundary & (kinds[1:] != _GAP)) + 1
    ends = np.flatnonzero(is_boundary & (kinds[:-1] != _GAP)) + 1
    kinds = kinds[starts]
    kinds[kinds == _IDEOGRAPH] = _WORD
    kinds[is_capital[starts] & ~is_capital[starts + 1] & (ends - starts > 1)] = _NAME
    return starts, ends, kinds


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        if unicodedata.east_asian_width(character) == "W":
            return _IDEOGRAPH
        return _NAME if category in ("Lu", "Lt") else _WORD
    if category[0] == "N":
        return _NUMBER
    if category == "Sc" or character in "%°":
        return _UNIT
    return _POINT if character in ".," else _GAP
