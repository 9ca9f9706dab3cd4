"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from basinrank.llm import graph, minhash
from basinrank.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates
from basinrank.sources.summaries import create_summary_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    create_edge_case_documents,
    reference_connected_components,
    split_words,
)
from tests.support import collect_by_key


def brute_force_deduplicate(texts: dict, shingle_size: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = reference_connected_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    }


def run_minhash_dedup(docs_df, shingle_size: int) -> dict:
    clusters_df = cluster_near_duplicates(docs_df, MinHash(shingle_words=shingle_size))
    return collect_by_key(
        clusters_df, "n_shingles", "component_id", "kept", key="doc_id"
    )


def make_near_duplicate_texts() -> dict:
    """Generate groups of varying size with near-threshold similarity, a long chain of edits, and exact duplicates."""
    rng, texts = random.Random(1), []

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    for group, size in enumerate([150, 20, 5, 3, 2, 2, 2, 1, 1]):
        texts += [
            replace_random_words(generate_words(group, 120), rng.randint(1, 7))
            for _ in range(size)
        ]
    texts.append(generate_words("chain", 120))
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 2))
    texts += [texts[3]] * 60
    rng.shuffle(texts)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}


@pytest.mark.parametrize("size", [2, 5])
def test_clusters_match_brute_force(spark, size):
    texts = make_near_duplicate_texts()
    assert run_minhash_dedup(documents(spark, texts), size) == brute_force_deduplicate(
        texts, size
    )


def test_clusters_match_brute_force_with_split_buckets_and_no_broadcast(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", 8000)
    monkeypatch.setattr(graph, "MAX_TASK_LINKS", 0)
    texts = make_near_duplicate_texts()
    assert run_minhash_dedup(documents(spark, texts), 2) == brute_force_deduplicate(
        texts, 2
    )


def test_jaccard_threshold_is_exact(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in zip("aabb", (101, 81, 101, 80))
    ]
    assert [
        row[1]
        for _, row in sorted(run_minhash_dedup(documents(spark, texts), 2).items())
    ] == [0, 0, 2, 3]


def test_large_component_is_not_compared_with_itself(spark):
    rows = [
        (7, doc_id, minhash.BLOCK_WEIGHT // 10, max(doc_id - 996, 0))
        for doc_id in range(1000)
    ]
    members_df = create_summary_df(
        spark, rows, "bucket long, doc_id long, weight long, component long"
    )
    cells_df = minhash._remaining_cells(members_df)
    assert cells_df.filter("component = 0").count() == 997
    assert (
        cells_df.groupBy("low_block", "high_block")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 30
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimates_correct_for_random_collisions(bits):
    hasher = MinHash(bands=400, bits=bits)
    shingle_hashes = (
        np.random.default_rng(0).integers(2**63, size=3000).astype(np.uint64)
    )
    shingle_sets = [
        shingle_hashes[start : start + 900] for start in (0, 0, 100, 300, 900)
    ]
    base_signature, *other_signatures = hasher.signatures(hasher.minima(shingle_sets))
    np.testing.assert_allclose(
        hasher.estimate(base_signature, np.array(other_signatures)),
        [1.0, 0.8, 0.5, 0.0],
        atol=0.06,
    )


def test_handles_edge_case_rows(spark):
    expected = brute_force_deduplicate(EDGE_CASE_TEXTS, 5)
    assert run_minhash_dedup(create_edge_case_documents(spark), 5) == expected
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    assert collect_by_key(deduplicated_df, "text", key="doc_id") == {
        component_id: EDGE_CASE_TEXTS[component_id]
        for _, component_id, _ in expected.values()
    }
