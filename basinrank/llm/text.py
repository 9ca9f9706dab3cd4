"""Represent a batch of UTF-8 texts as flat arrays of words or characters."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basinrank.llm.arrays import counts_to_offsets, chain, mix64, ragged_indices

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_WHITE_SPACE_PATTERN = re.compile(rb"\s")
# Temporary arrays are several times the size of the input, so long texts are processed in blocks.
_CHARACTER_BLOCK, _SPAN_BLOCK = 2**20, 2**16


def decode(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode("utf-8", "replace")


def split_at_word_boundaries(text: bytes, min_bytes: int) -> Iterator[bytes]:
    """Split the text into chunks, each ending at the first ASCII whitespace after ``min_bytes`` bytes."""
    start = 0
    while match := _WHITE_SPACE_PATTERN.search(text, start + min_bytes):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def hash_spans(
    data: bytes | np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``. The spans must be sorted by position."""
    data, hashes = memoryview(data), np.empty(len(starts), np.uint64)
    for block_start in range(0, len(starts), _SPAN_BLOCK):
        block, offset = (
            slice(block_start, block_start + _SPAN_BLOCK),
            starts[block_start],
        )
        byte_offsets = (
            (positions[block] - offset) * data.itemsize for positions in (starts, ends)
        )
        hashes[block] = _hash_bytes(
            data[offset : ends[block][-1]].tobytes(), *byte_offsets
        )
    return hashes


def _hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return chain(
            mix64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]),
            bytes_left.view(np.uint64),
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, chunk_idx = ragged_indices((lengths[long_spans] - 1) >> 3)
    span_idx = long_spans[span_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace. Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], split_before: bytes = b"") -> Words:
        """Split the texts on whitespace, and also wherever a byte in ``split_before`` follows an ASCII letter."""
        data = b" ".join([b"", *texts, b""])
        codes = np.frombuffer(data, np.uint8)
        in_word = (codes != 32) & (codes - np.uint8(9) > 4)
        is_start = in_word[1:] > in_word[:-1]
        is_end = in_word[1:] < in_word[:-1]
        if split_before:
            is_split_char = np.frombuffer(
                data.translate(bytes(code in split_before for code in range(256))), bool
            )
            is_split = is_split_char[1:] & ((codes[:-1] | 32) - np.uint8(97) < 26)
            is_start = is_start | is_split
            is_end = is_end | is_split
        starts = np.flatnonzero(is_start) + 1
        bounds = np.searchsorted(
            starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(data, starts, np.flatnonzero(is_end) + 1, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and batch-level start offset of each sliding window of ``width`` items within a text."""
    text_idx, positions = ragged_indices(np.maximum(np.diff(bounds) - width + 1, 0))
    return text_idx, bounds[text_idx] + positions


@dataclass(frozen=True)
class Characters:
    """Decoded texts. Text ``i``, padded with a space at each end, spans ``bounds[i]`` to ``bounds[i + 1]``."""

    joined: str
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Characters:
        """Decode, pad and concatenate a non-empty sequence of texts."""
        padded = [f" {decode(text)} " for text in texts]
        return cls("".join(padded), counts_to_offsets([len(text) for text in padded]))

    def translate(
        self, convert: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character through ``convert``, which is called once per distinct character in each block."""
        converted = np.empty(len(self.joined), dtype)
        for start in range(0, len(converted), _CHARACTER_BLOCK):
            block = slice(start, start + _CHARACTER_BLOCK)
            codes = np.frombuffer(self.joined[block].encode("utf-32-le"), "<u4")
            alphabet = np.concatenate(
                (np.arange(128), np.flatnonzero(np.bincount(codes[codes >= 128])))
            )
            lookup_table = np.zeros(alphabet[-1] + 1, dtype)
            lookup_table[alphabet] = [convert(chr(code)) for code in alphabet]
            converted[block] = lookup_table.take(codes)
        return converted


def lower_code(character: str) -> int:
    """Return the code point of the lowercased character."""
    return ord(character.lower()[0])


def hashed_ngrams(
    codes: np.ndarray, bounds: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """Yield blocks of ``text_index << bits | bucket`` keys for all n-grams of the given ``orders`` within each text."""
    dtype = np.min_scalar_type(len(bounds) << bits | 2**31)
    text_prefixes = np.arange(len(bounds) - 1, dtype=dtype) << bits
    for start in range(0, len(codes), _CHARACTER_BLOCK):
        block = codes[start : start + _CHARACTER_BLOCK + max(orders) - 1]
        char_prefixes = np.repeat(
            text_prefixes, np.diff(bounds.clip(start, start + len(block)))
        )
        hashes = np.ones(min(_CHARACTER_BLOCK, len(block)), np.uint32)
        for order in range(1, max(orders) + 1):
            last_chars = slice(order - 1, order - 1 + _CHARACTER_BLOCK)
            hashes = (
                hashes[: len(block[last_chars])] ^ block[last_chars]
            ) * _NGRAM_MULTIPLIER
            if order in orders:
                ngram_prefixes = char_prefixes[: len(hashes)]
                yield (ngram_prefixes | hashes >> (32 - bits))[
                    ngram_prefixes == char_prefixes[last_chars]
                ]
            hashes ^= hashes >> 15
