"""Test the corpus pipeline stages, individually and end to end, on synthetic documents."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from basinrank.operators import lookup
from basinrank.sources.scratch import get_checkpoint_dir, checkpoint_as_table
from basinrank.sources.summaries import create_summary_df
from tests.llm.corpora import create_edge_case_documents, generate_text
from tests.llm.test_tokens import load_reference_encoder
from tests.support import collect_by_key

PASSAGE = generate_text("passage", 70)
ITEM = generate_text("item", 25)
FOREIGN_SYLLABLES = "os la de mar ra co ción ñ"
TEXTS = {
    0: f"{generate_text(0, 200)} {PASSAGE}",
    1: generate_text(1, 300),
    2: generate_text(2, 200, syllables=FOREIGN_SYLLABLES),
    3: "1234 ---",
    4: None,
    5: generate_text(1, 300),
    6: f"{generate_text(1, 300)} with a tail",
    7: f"{generate_text(7, 100)} before {PASSAGE} after",
    8: PASSAGE,
    9: f"{generate_text(9, 100)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "es" if doc_id == 2 else "fi", "web", len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    docs_df = create_summary_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    create_summary_df(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.fixture(params=[lookup.MAX_BROADCAST_BYTES, 64], ids=["broadcast", "sifted"])
def any_lookup_size(request, monkeypatch):
    """Run with lookup tables that are broadcast in full, then with a limit so low that only their Bloom filters are."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", request.param)


def test_packed_ids_reflect_every_stage(spark, folder, any_lookup_size):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    packed_ids = collect_by_key(corpus_pipeline.run(spark, folder), "ids", key="doc_id")
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
    expected_texts = {
        0: TEXTS[0],
        1: TEXTS[1],
        2: TEXTS[2],
        7: f"{generate_text(7, 100)} before after",
    }
    encode = load_reference_encoder("word_bpe_49k.json")
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in packed_ids.items()
    } == {doc_id: [*encode(text), 0] for doc_id, text in expected_texts.items()}


def test_passage_removal_updates_n_chars(spark, folder):
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert collect_by_key(
        deduplicated_df.filter("doc_id in (4, 5, 6)"), "text", "n_chars", key="doc_id"
    ) == {
        4: (None, 0),
        6: ("with a tail", 11),
    }


def test_filter_stages_preserve_schema_for_edge_case_rows(
    spark, folder, any_lookup_size
):
    docs_df = create_edge_case_documents(spark).withColumns(
        {"lang": lit("fi"), "n_removed": lit("extra"), "a.b": lit(1)}
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = checkpoint_as_table(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert docs_df.select("score", "n_removed").distinct().collect() == [
        ("extra", "extra")
    ]
    assert {row.doc_id for row in pack_stage(spark, docs_df, folder).collect()} == {
        -(2**63),
        4,
        6,
        7,
        8,
        9,
        11,
        12,
    }


@pytest.mark.parametrize("languages", [("fi",), ("fi", "es")])
def test_drops_unknown_script_even_with_known_language_tag(spark, folder, languages):
    arabic_text = "النهر يجري إلى البحر " * 5
    kwargs_by_lang = {"fi": {}, "es": {"syllables": FOREIGN_SYLLABLES}}
    rows = [
        (generate_text(seed, 30, **kwargs_by_lang[lang]), lang)
        for lang in languages
        for seed in range(150)
    ]
    rows += [
        (arabic_text, None),
        (f"{arabic_text} ka", "fi"),
        (f"{generate_text(0, 60)} {arabic_text}", None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_summary_df(spark, rows, "text string, lang string"), folder
    )
    assert set(rows) - set(filtered_df.collect()) == set(rows[-3:-1])


def test_drops_only_texts_without_letters_when_language_tags_are_null(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    assert set(TEXTS) - set(collect_by_key(filtered_df, "text", key="doc_id")) == {3, 4}


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
