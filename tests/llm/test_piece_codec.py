"""Test BPE merge order and decoding against the sentencepiece library applied to whole texts."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from basinrank.llm import piece_codec
from basinrank.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from basinrank.llm.queries import COUNTING_VOCABULARY, piece_round_trips, read_table
from basinrank.llm.tokenization import Vocabulary
from basinrank.sources.summaries import create_summary_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_edge_case_documents
from tests.llm.test_manifest import digest
from tests.llm.test_tokens import EDGE_CASE_FRAGMENTS
from tests.support import collect_by_key

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
TEXT_STRATEGY = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join)
    | st.text()
    | st.text(" a=.")
).map(str.encode)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)


@pytest.mark.parametrize("limit", [2**20, 5], ids=["roomy", "cramped"])
def test_encode_matches_sentencepiece_for_arbitrary_bytes(
    vocabulary, library, limit, monkeypatch
):
    monkeypatch.setattr(piece_codec, "PART_BYTES", limit)
    monkeypatch.setattr(piece_codec, "REMEMBERED_BYTES", limit)
    codec = PieceCodec(vocabulary)

    @HYPOTHESIS_SETTINGS
    @given(st.lists(TEXT_STRATEGY | st.binary(), max_size=4))
    def check(texts):
        assert codec.encode(texts).to_pylist() == [
            library.encode(text) for text in texts
        ]

    check()


def test_decode_matches_sentencepiece_for_arbitrary_ids(vocabulary, library):
    codec = PieceCodec(vocabulary)
    edge_case_ids = library.piece_to_id(
        "<unk> <s> </s> ▁ ▁▁ <0xE2> <0x96> <0x20>".split()
    )

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.sampled_from(edge_case_ids)
            | st.integers(0, 300)
            | st.integers(0, 31_999),
            min_size=1,
            max_size=12,
        )
    )
    def check(ids):
        assert codec.decode(pa.array([[], ids], pa.list_(pa.int32()))) == [
            "",
            library.decode(ids),
        ]

    check()


def test_tied_scores_merge_left_to_right(vocabulary, library):
    codec = PieceCodec(vocabulary)
    for text in (character * count for character in " =a" for count in range(1, 70)):
        assert [
            symbol.replace(" ", "▁") for symbol in codec.merge(f" {text}")
        ] == library.encode(text, out_type=str)


def test_text_without_spaces_is_merged_in_short_segments(vocabulary, library):
    codec = PieceCodec(vocabulary)
    text = "河水从高山流向大海，需要多少天。\n" * 5000
    assert codec.encode([text.encode()]).to_pylist() == [library.encode(text)]
    assert max(map(len, codec._known)) < 20


def test_raises_on_sentencepiece_mismatch_or_unknown_id(vocabulary):
    codec = PieceCodec(vocabulary)
    del codec._costs[" river"]
    with pytest.raises(ValueError, match="encodes ' river' differently"):
        codec.encode([b"a river"])
    codec._word_starts.clear()
    with pytest.raises(ValueError, match="decodes these pieces differently"):
        codec.decode(codec.encode([b"a lake"]))
    with pytest.raises(ValueError, match="no piece with the id 32000"):
        codec.decode(pa.array([[32_000]]))


def test_rejects_unsupported_vocabularies(spark, vocabulary):
    # Synthetic variants: an appended protobuf field overrides the model type or enables extra-whitespace removal.
    for proto_field in (b"\x12\x02\x18\x01", b"\x1a\x02\x20\x01"):
        with pytest.raises(ValueError, match="Only merge-type"):
            encode_pieces(
                create_edge_case_documents(spark),
                Vocabulary(vocabulary.content + proto_field, True),
            )
    with pytest.raises(ValueError, match="need a sentencepiece"):
        PieceCodec(Vocabulary.load("word_bpe_49k.json"))


def test_handles_edge_case_rows(spark, vocabulary, library):
    docs_df = create_edge_case_documents(spark).withColumns(
        dict.fromkeys(("ids", "decoded"), lit("extra"))
    )
    rows = decode_pieces(encode_pieces(docs_df, vocabulary), vocabulary).collect()
    expected = [
        (
            doc_id,
            tuple(library.encode(text or "")),
            (text or "").replace("▁", " "),
            "extra",
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded, row.annotation) for row in rows
    ) == Counter(expected)
    null_ids_df = create_summary_df(
        spark,
        [(0, None), (1, [None, 1, *library.encode("a"), 2])],
        "n int, ids array<long>",
    )
    assert collect_by_key(
        decode_pieces(null_ids_df, vocabulary), "decoded", key="n"
    ) == {0: "", 1: "a"}


def test_sample_round_trip_digests_match_sentencepiece(spark, sample_dir, library):
    texts = collect_by_key(
        read_table(spark, sample_dir, "documents"), "text", key="doc_id"
    )
    expected = {
        doc_id: (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in zip(texts, library.encode(list(texts.values())))
    }
    round_trips_df = piece_round_trips(spark, sample_dir)
    assert (
        collect_by_key(
            round_trips_df, "n_tokens", "ids_sha256", "decoded_sha256", key="doc_id"
        )
        == expected
    )
