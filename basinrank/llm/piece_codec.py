"""Encode and decode texts with a SentencePiece BPE vocabulary (Kudo and Richardson, 2018).

A text is first split into characters. Every adjacent pair that forms a piece goes into a priority queue, and the
highest-scoring pair, the leftmost on a tie, is merged until none is left. No merge can join two bytes that are never
adjacent in any piece. Texts are split at those boundaries into *segments* of about one word, and each task caches
the ids of its distinct segments.

Every Arrow batch is validated against the sentencepiece library, which encodes all of the batch's uncached segments
and decodes all of its distinct ids. A mismatch fails the job.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from basinrank.llm.arrays import to_list_array, counts_to_offsets
from basinrank.llm.frames import Batches, with_text_batch_columns, with_batch_columns
from basinrank.llm.tokenization import Vocabulary

REMEMBERED_BYTES = 64 * 2**20
PART_BYTES = 2**20

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ID_DTYPE = np.dtype(np.intc)
# Python memory overhead per cache entry, excluding the segment's text and ids.
_ENTRY_BYTES = 130
_PROBE_TEXT = "  It's one of the 12,345 Rivers;  \tÉté ﬁne ① (x+y)... a\n\nb 水の \U0001f30a <s> \0unbelievable "


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the sentencepiece library without BOS or EOS ids.

    Does not shuffle. A null or empty text has no ids. A very long one is encoded in chunks, even if it has no
    spaces, and invalid UTF-8 bytes are treated as U+FFFD. All rows are kept, including duplicates; an existing
    ``ids`` column is replaced, and empty input gives empty output.
    """
    PieceCodec(vocabulary).require_support()

    def encode(batches: Batches) -> Iterator[tuple]:
        codec = PieceCodec(vocabulary)
        return ((codec.encode(batch["text"].to_pylist()),) for batch in batches)

    return with_text_batch_columns(docs, encode, "ids array<int>")


def decode_pieces(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    Lists may have any length, and a null list is treated as empty. Null, BOS and EOS ids produce no text, and each
    invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary id raises an error. Does not shuffle; all rows are kept,
    and empty input gives empty output.
    """
    PieceCodec(vocabulary).require_support()

    def decode(batches: Batches) -> Iterator[tuple]:
        codec = PieceCodec(vocabulary)
        return ((codec.decode(batch["ids"]),) for batch in batches)

    return with_batch_columns(
        rows, decode, "decoded string", ids=coalesce("ids", F.array())
    )


class PieceCodec:
    """Per-task encoder and decoder. Pieces are stored with plain spaces instead of the whitespace marker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if not vocabulary.is_sentencepiece:
            raise ValueError("Pieces need a sentencepiece .model file")
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content
        )
        piece_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in processor.id_to_piece(piece_ids)
        ]
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        self._is_control = np.array(processor.is_control(piece_ids))
        special = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        special |= dict.fromkeys(np.flatnonzero(self._is_control).tolist(), b"")
        special[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()

        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special
        }
        self._costs = {
            piece: -score
            for piece, score in zip(
                self._ids, processor.get_score(list(self._ids.values()))
            )
        }
        self._word_starts = {
            piece_id for piece, piece_id in self._ids.items() if piece[0] == " "
        }
        self._surfaces = pa.array(
            [special.get(i, piece.encode()) for i, piece in enumerate(pieces)],
            pa.large_binary(),
        )
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[
            *zip(*{pair for piece in self._ids for pair in pairwise(piece.encode())})
        ] = True
        self._may_join[:, _CONTINUATION_BYTES] = True
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def require_support(self) -> None:
        """Raise ``ValueError`` if the vocabulary is not BPE, lacks byte fallback, or normalises the text."""
        preserves_text = self._library.normalize(
            _PROBE_TEXT
        ) == f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK)
        is_bpe = self._merged_ids(f" {_PROBE_TEXT}") == self._library.encode(
            _PROBE_TEXT
        )
        if len(set(self._byte_ids)) < 256 or not (preserves_text and is_bpe):
            raise ValueError(
                "Only merge-type vocabularies with byte fallback and without normalisation are supported"
            )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text into token ids, prepending a space so that the first word is treated like any other."""
        prefixed = [
            (
                b" " + _replace_invalid_utf8(text).replace(_SPACE_MARK, " ").encode()
                if text
                else b""
            )
            for text in texts
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_bounds = counts_to_offsets([*map(len, prefixed)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[text_bounds] = True

        ids = bytearray()
        bounds = np.zeros_like(text_bounds)
        start = 0
        while start < len(data):
            stop = min(start + PART_BYTES, len(data))
            stop += is_boundary[stop:].argmax()
            segment_bounds = start + np.flatnonzero(is_boundary[start : stop + 1])
            buffers = [None, pa.py_buffer(segment_bounds), pa.py_buffer(data)]
            segments = pa.Array.from_buffers(
                pa.large_binary(), len(segment_bounds) - 1, buffers
            ).dictionary_encode()
            offsets, packed = _string_buffers(
                self._packed_ids(segments.dictionary.to_pylist()).take(segments.indices)
            )
            bounds += (
                offsets[segment_bounds.searchsorted(text_bounds.clip(start, stop))]
                // _ID_DTYPE.itemsize
            )
            ids += packed
            start = stop
        return to_list_array(np.frombuffer(ids, _ID_DTYPE), bounds)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids into text."""
        distinct_ids = id_lists.flatten().unique().drop_null().to_numpy()
        if len(
            unknown_ids := distinct_ids[
                (distinct_ids < 0) | (distinct_ids >= len(self._surfaces))
            ]
        ):
            raise ValueError(
                f"The vocabulary has no piece with the id {unknown_ids[0]}"
            )
        if len(distinct_ids) and self._text(distinct_ids) != self._library.decode(
            distinct_ids.tolist()
        ):
            raise ValueError(
                "The sentencepiece library decodes these pieces differently"
            )
        return [self._text(ids.values.drop_null().to_numpy()) for ids in id_lists]

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges until no adjacent pair forms a piece, and return the remaining symbols."""
        get_cost, size = self._costs.get, len(text)
        # Linked list: the symbol at i ends at ``ends[i]`` and follows ``prev[i]``. Merged-away symbols get a tombstone.
        ends = list(range(1, size + 3))
        prev = list(range(-1, size))
        tombstone = size + 1
        heap = [
            (cost, i, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(text[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if ends[middle] != end:
                continue
            ends[start], ends[middle], prev[end] = end, tombstone, start
            if start and (cost := get_cost(text[prev[start] : end])) is not None:
                heappush(heap, (cost, prev[start], end))
            if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
                heappush(heap, (cost, start, ends[end]))
        return [text[start:end] for start, end in enumerate(ends) if end <= size]

    def _packed_ids(self, segments: list[bytes]) -> pa.Array:
        """Return each distinct segment's ids as bytes. Cache misses are encoded and validated against the library."""
        if self._known_bytes > REMEMBERED_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = [segment for segment in segments if segment not in self._known]
        # The NUL stops the segment from merging with the space that the library prepends to every text.
        for segment, expected in zip(
            uncached,
            self._library.encode(
                [b"\0" + segment for segment in uncached], num_threads=1
            ),
        ):
            if (ids := self._merged_ids(segment.decode())) != expected[2:]:
                raise ValueError(
                    f"The sentencepiece library encodes {segment.decode()!r:.80} differently"
                )
            self._known[segment] = array(_ID_DTYPE.char, ids).tobytes()
            self._known_bytes += (
                len(segment) + _ID_DTYPE.itemsize * len(ids) + _ENTRY_BYTES
            )
        return pa.array(
            [self._known[segment] for segment in segments], pa.large_binary()
        )

    def _merged_ids(self, text: str) -> list[int]:
        """Return the ids of the merged symbols, using byte fallback for out-of-vocabulary characters."""
        ids = []
        for symbol in self.merge(text):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _text(self, ids: np.ndarray) -> str:
        (offsets, data), is_control = (
            _string_buffers(self._surfaces.take(ids)),
            self._is_control[ids],
        )
        # A multi-byte character cannot span a BOS or EOS id.
        bounds = offsets[[0, *np.flatnonzero(is_control), len(ids)]]
        text = "".join(
            _replace_invalid_utf8(data[start:stop]) for start, stop in pairwise(bounds)
        )
        return (
            text[1:]
            if text and int(ids[is_control.argmin()]) in self._word_starts
            else text
        )


def _string_buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, bytes]:
    """Return the offsets and data buffers of a newly built (unsliced) array."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return bounds, data[: bounds[-1]].to_pybytes()


def _replace_invalid_utf8(text: bytes) -> str:
    """Decode as UTF-8, replacing each individual invalid byte with U+FFFD."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", text.decode(errors="surrogateescape")
        )
