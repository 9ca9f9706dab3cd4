"""Test token counts and sequence packing against the tokenizer libraries applied to whole texts."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from basinrank.llm import packing, queries, tokenization
from basinrank.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
    swap_search,
)
from basinrank.llm.tokenization import Vocabulary, WordEncoder, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"    \n\taZé7水▁'.,!<|>=_ ̸́̌JΣ\x1c\x85",
    "'s",
    "the",
    "The",
    "<|endoftext|>",
    "<s>",
]


def load_reference_encoder(filename: str):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / filename)
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_does_not_change_tokens(name, monkeypatch):
    for limit_name, value in (
        ("PART_CHARACTERS", 1),
        ("BATCH_BYTES", 20),
        ("REMEMBERED_BYTES", 500),
    ):
        monkeypatch.setattr(tokenization, limit_name, value)
    encoder = WordEncoder(Vocabulary.load(name))
    encode = load_reference_encoder(name)
    assert encoder._can_cut and encoder.by_word == name.startswith("word")

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def check(texts):
        expected = [encode(text) for text in texts]
        utf8_texts = [text.encode() for text in texts]
        ids, offsets = encoder.ids(utf8_texts)
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected
        assert encoder.lengths(utf8_texts).tolist() == [len(ids) for ids in expected]

    check()


@pytest.mark.parametrize(
    "unit",
    ["河水从高山流向大海，需要多少天。\n", "aGVsbG8rd29ybGQ=", "{1:[2,-3]},  \t"],
)
def test_long_text_without_word_separators_is_counted_in_bounded_chunks(unit):
    encoder = tokenization.Encoder(Vocabulary.load(TOKENIZER_FILES[0]))
    text = unit * 5000
    assert encoder.lengths([text.encode()]).tolist() == [
        len(load_reference_encoder(TOKENIZER_FILES[0])(text))
    ]
    assert max(
        len(chunk.text) for chunk in encoder._parts(text)
    ) < tokenization.PART_CHARACTERS + len(unit)


def test_normalizing_vocabulary_splits_text_only_at_spaces():
    # Synthetic variant: an appended protobuf field enables extra-whitespace removal.
    model_proto = Vocabulary.load(TOKENIZER_FILES[0]).content + b"\x1a\x02\x20\x01"
    text = "水,  " * 5000
    encoder = tokenization.Encoder(Vocabulary(model_proto, True))
    assert len(list(encoder._parts(text))) == 1
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    assert encoder.lengths([text.encode()]).tolist() == [
        len(reference_tokenizer.encode(text))
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    counts_df = count_tokens(
        create_edge_case_documents(spark), Vocabulary.load(TOKENIZER_FILES[0])
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "annotation").collect()
    ) == Counter(expected)


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("byte_bpe_50k.tiktoken")


def test_packing_round_trips_edge_case_rows(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            create_edge_case_documents(spark), Vocabulary.load(TOKENIZER_FILES[1])
        ),
        shard_pieces=100,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked = defaultdict(list)
    for row in packed_df.drop("ids").orderBy("doc_id", "piece").collect():
        assert row.start == 2048 * row.piece == len(unpacked[row.doc_id])
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    encode = load_reference_encoder(TOKENIZER_FILES[1])
    assert unpacked == {
        doc_id: [*encode(text or ""), 0] for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert max(map(len, sequences.values())) <= 2048
    assert sum(map(len, sequences.values())) == sum(map(len, unpacked.values()))


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [generate_text(seed, seed * 37 % 90) for seed in range(600)]
    )
    pieces_df = split_into_pieces(
        docs_df, Vocabulary.load(TOKENIZER_FILES[1]), capacity=256
    ).drop("ids")
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), 256, shard_pieces=300).collect())
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len({row.sequence_id for row in single_partition_rows})
        <= 1.03 * sum(row.length for row in single_partition_rows) / 256
    )


def test_swap_search_uses_fewer_bins_than_best_fit():
    assert best_fit_decreasing([4, 4, 3, 3, 3, 3], 10) == [[4, 4], [3, 3, 3], [3]]
    assert [sorted(items) for items in swap_search([[4, 4], [3, 3, 3], [3]], 10)] == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 100), (20, 50), (25, 35), (51, 100)]
)
def test_swap_search_preserves_pieces_and_never_decreases_squared_load(
    shortest, longest
):
    lengths = random.Random(0).choices(range(shortest, longest + 1), k=900)
    initial_loads = [sum(items) for items in best_fit_decreasing(lengths, 100)]
    bins = swap_search(best_fit_decreasing(lengths, 100), 100)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 100
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        load**2 for load in initial_loads
    )
    assert (
        math.ceil(sum(lengths) / 100)
        <= len(bins)
        <= len(initial_loads) - 5 * (shortest == 20)
    )


def test_swap_search_reaches_local_optimum_and_usually_global_optimum():
    @cache
    def min_bins(lengths: tuple[int, ...], free_space: int) -> int:
        candidates = [
            (lengths[:n] + lengths[n + 1 :], length) for n, length in enumerate(lengths)
        ]
        return min(
            (
                (
                    min_bins(rest, free_space - n)
                    if n <= free_space
                    else 1 + min_bins(rest, 100 - n)
                )
                for rest, n in candidates
            ),
            default=0,
        )

    rng = random.Random(1)
    excess_bin_counts = Counter()
    for lengths in (rng.choices(range(20, 50), k=9) for _ in range(100)):
        excess_bin_counts[
            len(swap_search(best_fit_decreasing(lengths, 100), 100))
            - min_bins(tuple(sorted(lengths)), 0)
        ] += 1
    assert set(excess_bin_counts) <= {0, 1} and excess_bin_counts[0] >= 95
    bins = swap_search(
        [[length] for length in rng.choices(range(250, 520), k=2000)], 999
    )
    meets_lower_bound = len(bins) == math.ceil(sum(chain(*bins)) / 999)
    assert meets_lower_bound or not packing._run_swap_pass(
        [items for items in bins if sum(items) < 999], 999
    )


def test_sample_piece_checksums_match_reference_token_ids(spark, sample_dir):
    encode = load_reference_encoder(TOKENIZER_FILES[1])
    expected = set()
    for doc_id, text in (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = np.array([*encode(text), 0], "<u4")
        expected |= {
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        }
    assert (
        set(
            queries.packed_pieces(spark, sample_dir)
            .select("doc_id", "start", "ids_crc32")
            .collect()
        )
        == expected
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="cannot be packed"):
        best_fit_decreasing([11], 10)
