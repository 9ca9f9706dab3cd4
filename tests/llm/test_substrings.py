"""Test repeated-passage removal against a brute-force index of all sliding windows."""

from __future__ import annotations

import random

import pytest

from basinrank.llm import substrings
from basinrank.llm.substrings import remove_repeated_passages, find_repeated_spans
from basinrank.llm.text import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    create_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_by_key


def brute_force_deduplicate(texts: dict, window: int) -> dict:
    first_seen, expected = {}, {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(" ".join(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        expected[doc_id] = (
            [word for n, word in enumerate(words) if n not in removed],
            len(words),
            len(removed),
        )
    return expected


def run_substring_dedup(docs_df, *sizes: int) -> dict:
    rows = collect_by_key(
        remove_repeated_passages(docs_df, *sizes),
        "text",
        "n_words",
        "n_removed",
        key="doc_id",
    )
    return {
        doc_id: (split_words(text), *counts) for doc_id, (text, *counts) in rows.items()
    }


def make_overlapping_texts() -> dict:
    """Generate texts with varied whitespace that share source passages, from below the window size to full length."""
    rng = random.Random(2)
    sources = [generate_words(n, 130) for n in range(4)]
    texts = []
    for index in range(120):
        words = generate_words(f"own {index}", rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, 60)
            insert_at = rng.randint(0, len(words))
            words[insert_at:insert_at] = rng.choice(sources)[
                start : start + rng.choice([20, 49, 50, 51, 70, 130])
            ]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    return dict(zip(rng.sample(range(1000), 150), texts + [texts[5]] * 30))


@pytest.mark.parametrize("sizes", [(50, 12), (7, 1)])
def test_removals_match_brute_force(spark, sizes):
    texts = make_overlapping_texts()
    assert run_substring_dedup(
        documents(spark, texts), *sizes
    ) == brute_force_deduplicate(texts, sizes[0])


def test_removals_match_brute_force_when_skewed_buckets_are_split(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(substrings, "MAX_BUCKET_RUNS", 8)
    texts = make_overlapping_texts()
    assert run_substring_dedup(documents(spark, texts)) == brute_force_deduplicate(
        texts, 50
    )


@pytest.mark.parametrize(
    "order",
    [range(3000), range(3000)[::-1], random.Random(0).sample(range(3000), 3000)],
)
def test_local_dedup_emits_run_text_once_regardless_of_input_order(order):
    runs = list(
        substrings._deduplicate_runs_locally(
            substrings._Run(7, doc_id, 0, 50, b"common") for doc_id in order
        )
    )
    assert [run.doc_id for run in runs if run.text] == [0]
    assert sorted(run.doc_id for run in runs if not run.text) == list(range(1, 3000))


def test_duplicates_in_descending_id_order_do_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_REMEMBERED_BYTES", 50_000)
    texts = make_overlapping_texts() | dict.fromkeys(
        range(2000, 3000), generate_text("common", 80)
    )
    captured_dfs = []
    original_map_batches = substrings.map_batches

    def spy_map_batches(df, batch_fn, schema):
        captured_dfs.append(original_map_batches(df, batch_fn, schema))
        return captured_dfs[-1]

    monkeypatch.setattr(substrings, "map_batches", spy_map_batches)
    docs_df = documents(spark, texts).sortWithinPartitions("doc_id", ascending=False)
    assert run_substring_dedup(docs_df) == brute_force_deduplicate(texts, 50)
    assert (
        captured_dfs[1].groupBy("bucket").count().agg({"count": "max"}).first()[0] < 100
    )


def test_preserves_whitespace_between_retained_words(spark):
    docs_df = documents(spark, ["a b c a b c", " x\ty a\nb c\n\nz  w a b c", " a b\n"])
    deduplicated_df = remove_repeated_passages(docs_df, window=3)
    assert collect_by_key(deduplicated_df, "text", key="doc_id") == {
        0: "a b c a b c",
        1: "x\ty\n\nz  w",
        2: " a b\n",
    }
    assert sorted(map(tuple, find_repeated_spans(docs_df, window=3).collect())) == [
        (1, 2, 3),
        (1, 7, 3),
    ]


def test_runs_cover_each_window_once_with_bounded_overhead():
    _, _, run_starts, n_words = substrings._find_runs(
        Words.of([generate_text(0, 5000).encode()]), 50, 12
    )
    assert [
        n
        for start, count in zip(run_starts, n_words - 49)
        for n in range(start, start + count)
    ] == list(range(4951))
    assert n_words.sum() < 4 * 5000


def test_handles_edge_case_rows(spark):
    assert run_substring_dedup(
        create_edge_case_documents(spark)
    ) == brute_force_deduplicate(EDGE_CASE_TEXTS, 50)
    deduplicated_df = remove_repeated_passages(
        create_edge_case_documents(spark).filter("doc_id < 4")
    )
    assert collect_by_key(deduplicated_df, "text", "spans", "original", key="doc_id")[
        1
    ] == (None, "extra", "extra")
