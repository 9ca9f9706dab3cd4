"""Count and encode tokens with a pretrained tokenizer, exactly matching its library's output on each full text."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from basinrank.llm.arrays import (
    to_list_array,
    slices_by_size,
    counts_to_offsets,
    group_sums,
    run_offsets,
)
from basinrank.llm.frames import BATCH_BYTES, Batches, with_text_batch_columns
from basinrank.llm.text import Words, decode, hash_spans, split_at_word_boundaries

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PART_CHARACTERS = 2048
ENCODE_BYTES = 2**18
REMEMBERED_BYTES = 2**24

# A single space between letters or digits: no common tokenizer has a token that spans it.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece prepends a space to every input. A NUL sentinel separates it from the chunk; together they add two ids.
_SHIELD, _SHIELD_IDS = "\0", 2
_WORDS_PER_CALL = 256
_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.list_(pa.uint32())})
# A fast path is enabled only if it reproduces the tokenizer's output on this text.
_PROBE_TEXT = "It's one of the 12,345 Rivers in New York;  \tÉté, naïve (x+y)... a\n\nb 水 の 7 8 end!? "
# Characters that a normaliser would rewrite, or that would merge into one unknown token without byte fallback.
_RARE_CHARACTERS = "ﬁ①e\N{COMBINING ACUTE ACCENT}\U0010fffd\U0010fffd"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` .json or ``sentencepiece`` .model file, serialised with each task."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Read the file ``name`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / name
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
            )
        return cls(path.read_bytes(), path.suffix == ".model")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, excluding BOS, EOS and padding tokens.

    No shuffle is needed, and only the counts are returned from Python. Long texts are split where tokenization is
    unaffected, and the chunks are encoded in batches of equal byte size. Splits fall on single spaces between words
    or, in a long segment without one, between two characters that are not adjacent in any SentencePiece piece. A
    segment with neither is encoded whole.

    Null texts are treated as empty. All rows are preserved, including duplicates, and existing columns with these
    names are overwritten. Empty input gives empty output.
    """

    def count_batches(batches: Batches) -> Iterator[tuple]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield [len(text) for text in texts], encoder.lengths(texts)

    return with_text_batch_columns(docs, count_batches, "n_bytes long, n_tokens long")


class _TextChunk(NamedTuple):
    """A chunk of text to encode, and the number of leading token ids to discard from the result."""

    text: str
    surplus: int = 0


class Encoder:
    """A per-task tokenizer. It is single-threaded because Spark allocates one core per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._is_sentencepiece = vocabulary.is_sentencepiece
        if self._is_sentencepiece:
            self._model = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.content
            )
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._model = tokenizers.Tokenizer.from_buffer(vocabulary.content)
            self._model.no_truncation()
            self._model.no_padding()
        self._can_cut = [
            *chain(*self._encode(list(self._cut(_PROBE_TEXT, 1))))
        ] == self._encode([_PROBE_TEXT])[0]

    def lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each text."""
        encoded, bounds = self._encode_parts(texts)
        return group_sums(np.fromiter(map(len, encoded), np.int64), bounds)

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        encoded, bounds = self._encode_parts(texts)
        ids, lengths = _flatten_ids(encoded)
        return ids, counts_to_offsets(lengths)[bounds]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self._is_sentencepiece:
            return self._model.encode(texts, num_threads=1)
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_parts(
        self, texts: Sequence[bytes]
    ) -> tuple[Iterator[list[int]], np.ndarray]:
        """Return each chunk's token ids, encoded lazily in batches, and each text's offsets into the chunks."""
        chunks_per_text = [list(self._parts(text)) for text in map(decode, texts)]
        chunks = [*chain(*chunks_per_text)]
        batches = slices_by_size(
            [len(chunk.text.encode()) + 1 for chunk in chunks], ENCODE_BYTES
        )
        return chain.from_iterable(
            self._own_ids(chunks[batch]) for batch in batches
        ), counts_to_offsets([*map(len, chunks_per_text)])

    def _own_ids(self, chunks: list[_TextChunk]) -> list[list[int]]:
        encoded = self._encode([chunk.text for chunk in chunks])
        return [
            ids[chunk.surplus :] if chunk.surplus else ids
            for chunk, ids in zip(chunks, encoded)
        ]

    def _parts(self, text: str) -> Iterator[_TextChunk]:
        for segment in self._cut(text, PART_CHARACTERS) if self._can_cut else [text]:
            if len(segment) > 2 * PART_CHARACTERS and self._joined_pairs:
                yield from _split_at_piece_boundaries(
                    segment, PART_CHARACTERS, self._joined_pairs
                )
            else:
                yield _TextChunk(segment)

    @cached_property
    def _joined_pairs(self) -> set[str] | None:
        """The character bigrams found in vocabulary pieces, or None if splitting between other pairs is unsafe."""
        probe = _PROBE_TEXT + _RARE_CHARACTERS
        if not self._is_sentencepiece or self._model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARK):
            return None
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        bigrams = {
            first + second for piece in pieces for first, second in pairwise(piece)
        }
        is_exact = [
            *chain(*self._own_ids([*_split_at_piece_boundaries(probe, 1, bigrams)]))
        ] == self._encode([probe])[0]
        return (
            bigrams
            if is_exact and not any(_SHIELD in bigram for bigram in bigrams)
            else None
        )

    def _cut(self, text: str, min_chars: int) -> Iterator[str]:
        """Split at the first safe space after every ``min_chars`` characters. A segment without one stays whole."""
        start = 0
        while match := _SAFE_SPLIT_PATTERN.search(text, start + min_chars):
            yield text[start : match.start()]
            # Skip the space for SentencePiece, which prepends its own to every input.
            start = match.end() if self._is_sentencepiece else match.start()
        yield text[start:]


class WordEncoder(Encoder):
    """An encoder that caches token ids per word, if the tokenizer drops whitespace and uses an end-of-word suffix.

    Most words in a corpus are repeats, so this is several times faster. The cache holds ``REMEMBERED_BYTES`` of
    words and ids. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        suffix = (
            None
            if self._is_sentencepiece
            else getattr(self._model.model, "end_of_word_suffix", None)
        )
        self.by_word = bool(suffix)
        self._known = _WordTable()
        if self.by_word:
            added_tokens = [
                token.content
                for token in self._model.get_added_tokens_decoder().values()
            ]
            token_to_id = self._model.get_vocab()
            self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._marks = bytes(
                set(string.punctuation.encode()) - set("".join(added_tokens).encode())
            )
            self._ignores_case = self._encode([string.ascii_uppercase]) == self._encode(
                [string.ascii_lowercase]
            )
            # Words of ASCII letters can skip normalisation and regex pre-tokenization, which cost as much as the merges.
            self._bare = tokenizers.Tokenizer(self._model.model)
            self._bare.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
            for probe in (
                " ".join([_PROBE_TEXT, *added_tokens]),
                f"The rivers {string.ascii_letters}",
            ):
                self.by_word &= (
                    self.ids([probe.encode()])[0].tolist() == self._encode([probe])[0]
                )

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids and offsets as ``Encoder.ids``. Long texts are processed in chunks."""
        if not self.by_word:
            return super().ids(texts)
        chunks_per_text = [
            list(split_at_word_boundaries(text, BATCH_BYTES)) for text in texts
        ]
        chunks = [*chain(*chunks_per_text)]
        ids = []
        lengths = []
        for batch in slices_by_size([*map(len, chunks)], BATCH_BYTES):
            words = Words.of(
                [decode(chunk).encode() for chunk in chunks[batch]], self._marks
            )
            dict_encoded = words.strings().view(pa.large_string()).dictionary_encode()
            ids_per_word = self._word_ids(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            ids.append(ids_per_word.flatten().to_numpy())
            lengths.append(np.diff(ids_per_word.offsets.to_numpy()[words.bounds]))
        return (
            np.concatenate(ids),
            counts_to_offsets(np.concatenate(lengths))[
                counts_to_offsets([*map(len, chunks_per_text)])
            ],
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only the cache misses."""
        if self._ignores_case:
            words = pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)
        if self._known.table.nbytes > REMEMBERED_BYTES:
            self._known = _WordTable()
        rows = self._known.find(words)
        missing = words.filter(rows < 0)
        if len(missing):
            new_entries = self._encode_words(missing.unique())
            rows[rows < 0] = self._known.add(new_entries)[
                pc.index_in(missing, new_entries["word"]).to_numpy()
            ]
        return self._known.table["ids"].take(rows)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each ``word`` with its ``ids``. Words are batched by class: ASCII letters, Unicode letters or other."""
        char_classes = sum(
            predicate(words).cast("int8").to_numpy()
            for predicate in (pc.utf8_is_alpha, pc.ascii_is_alpha)
        )
        order = np.argsort(char_classes, kind="stable")
        sorted_words = words.take(order)
        batch_bounds = np.union1d(
            run_offsets(char_classes[order]), np.arange(0, len(order), _WORDS_PER_CALL)
        )
        encoded = (
            self._encode_together(np.array(sorted_words[start:stop]).tolist())
            for start, stop in pairwise(batch_bounds)
        )
        ids, lengths = map(np.concatenate, zip(*encoded))
        return pa.record_batch(
            [sorted_words, to_list_array(ids, counts_to_offsets(lengths))],
            _WORD_IDS_SCHEMA,
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-word token counts.

        Alphabetic words have one end-of-word token each, so they can be encoded as one text and split afterwards.
        """
        if all(map(str.isalpha, words)):
            text = " ".join(words)
            model = self._bare if text.isascii() else self._model
            ids = np.array(
                model.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                np.uint32,
            )
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        return _flatten_ids(self._encode(words))


class _WordTable:
    """A ``table`` of words and their token ids, indexed by sorted hashes. It is several times smaller than a dict."""

    def __init__(self) -> None:
        self.table = pa.RecordBatch.from_pylist([], _WORD_IDS_SCHEMA)
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or -1. Matches are verified, so a hash collision can only cause a miss."""
        if not len(self._rows):
            return np.full(len(words), -1)
        rows = self._rows.take(self._hashes.searchsorted(_hashes(words)), mode="clip")
        return np.where(pc.equal(self.table["word"].take(rows), words), rows, -1)

    def add(self, entries: pa.RecordBatch) -> np.ndarray:
        """Append the entries and return their row indices."""
        hashes = _hashes(entries["word"])
        rows = len(self.table) + np.arange(len(entries))
        order = hashes.argsort()
        insert_positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, rows[order])
        self.table = pa.concat_batches([self.table, entries])
        return rows


def _split_at_piece_boundaries(
    segment: str, min_chars: int, piece_bigrams: set[str]
) -> Iterator[_TextChunk]:
    """Split into chunks, each ending at the first position after ``min_chars`` characters that no piece can span."""
    split_points, position = [0], min_chars
    while position < len(segment):
        if (
            segment[position - 1 : position + 1].replace(" ", _SPACE_MARK)
            in piece_bigrams
        ):
            position += 1
        else:
            split_points.append(position)
            position += min_chars
    for start, stop in pairwise([*split_points, len(segment)]):
        yield (
            _TextChunk(_SHIELD + segment[start:stop], _SHIELD_IDS)
            if start
            else _TextChunk(segment[:stop])
        )


def _hashes(words: pa.LargeStringArray) -> np.ndarray:
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    return hash_spans(data, bounds[:-1], bounds[1:])


def _flatten_ids(encoded: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    arrays = [np.array(ids, np.uint32) for ids in encoded]
    return np.concatenate([np.empty(0, np.uint32), *arrays]), np.array(
        [len(ids) for ids in arrays], np.int64
    )
