"""Test Merkle manifests against reference trees built level by level from plain lists."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from basinrank import MissingInputError
from basinrank.llm.manifest import LEAF_COLUMNS, Manifest, TreeShape, leaf_digest
from basinrank.llm.tree_layout import SubtreeLayout
from basinrank.sources.summaries import create_summary_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_edge_case_documents
from tests.support import collect_by_key

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right sibling hashes at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 16) -> tuple[str, list[tuple]]:
    """Return the root hash and a ``(doc_id, leaf, subroot, proof)`` entry for each row."""
    entries_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(row))
    ):
        entries_by_source[row[1]].append((row[0], reference_leaf_hash(row)))
    sources = sorted(
        entries_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    trees = [
        reference_merkle_tree([leaf for _, leaf in entries_by_source[source]], fanout)
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return root, [
        (*entry, subroot, (*proof, *subroot_proof))
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for entry, proof in zip(entries_by_source[source], proofs)
    ]


def assert_matches_reference(manifest: Manifest, rows: list[tuple]) -> None:
    root, expected = reference_manifest(rows, manifest.shape.fanout)
    actual = manifest.verify(manifest.entries, "leaf").collect()
    assert manifest.root == root and all(
        row.verified and row.folded_root == root for row in actual
    )
    assert Counter(
        (row.doc_id, row.leaf, row.subroot, tuple(row.proof)) for row in actual
    ) == Counter(expected)


def make_rows_for_sources(sizes: dict) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 10_007 - 500, source, "en", n, f"Text é {n}")
        for n, source in enumerate(sources)
    ]


def reference_veb_order(
    level: int, index: int, num_levels: int, layout: SubtreeLayout
) -> list[tuple[int, int]]:
    """Return ``num_levels`` levels of this node's subtree in van Emde Boas order: top half, then each lower subtree."""
    if index >= layout.width(level):
        return []
    if num_levels == 1:
        return [(level, index)]
    top_levels = num_levels // 2
    order = reference_veb_order(level, index, top_levels, layout)
    for child in range(
        index * layout.fanout**top_levels, (index + 1) * layout.fanout**top_levels
    ):
        order += reference_veb_order(
            level - top_levels, child, num_levels - top_levels, layout
        )
    return order


@pytest.mark.parametrize(
    ("fanout", "height"), [(2, 0), (2, 1), (2, 6), (3, 4), (16, 2), (16, 3)]
)
def test_addresses_are_contiguous_in_veb_order(fanout, height):
    for num_leaves in np.unique(
        np.geomspace(1, fanout**height, 30).round().astype(int)
    ).tolist():
        layout = SubtreeLayout(fanout, height, num_leaves)
        nodes_by_address = {}
        for level in range(height + 1):
            addresses = layout.addresses(level, np.arange(layout.width(level)))
            nodes_by_address |= {
                address: (level, index)
                for index, address in enumerate(addresses.tolist())
            }
        assert nodes_by_address == dict(
            enumerate(reference_veb_order(height, 0, height + 1, layout))
        )


def test_matches_reference_for_boundary_source_sizes(spark):
    sizes = {
        None: 1,
        "": 2,
        "-": 15,
        "=": 16,
        "a": 17,
        "Z": 256,
        "￿": 257,
        "\U0001f30a": 4097,
    }
    assert_matches_reference(
        Manifest.build(create_summary_df(spark, make_rows_for_sources(sizes), SCHEMA)),
        make_rows_for_sources(sizes),
    )


def test_matches_reference_with_multiple_block_tiers_and_tasks(spark, large_data_plans):
    rows = make_rows_for_sources(
        {"hot": 82, "full": 81, **{f"site {size}": size for size in range(1, 11)}}
    )
    manifest = Manifest.build(
        create_summary_df(spark, rows, SCHEMA),
        shape=TreeShape(fanout=3, block_height=2),
    )
    assert manifest.blocks.agg(F.max("tier"), F.max("leaves")).first() == (2, 9)
    assert_matches_reference(manifest, rows)


def test_handles_edge_case_rows(spark):
    colliding_columns = dict.fromkeys(
        ("leaf", "tree", "position", "proof", "width", "_copy"), lit("extra")
    )
    docs_df = create_edge_case_documents(spark).withColumns(
        {"n_chars": lit(None).cast("long"), **colliding_columns}
    )
    assert_matches_reference(
        Manifest.build(docs_df),
        [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    docs_df = create_summary_df(spark, [(1, "web", None, 2, "é")], SCHEMA)
    assert Manifest.build(docs_df).root == digest("1:13:web-1:22:é")
    empty_manifest = Manifest.build(docs_df.limit(0))
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(empty_manifest.entries, "leaf").isEmpty()
    )


def test_saved_manifest_detects_altered_documents(spark, tmp_path):
    docs_df = create_summary_df(spark, make_rows_for_sources({"a": 40, "b": 3}), SCHEMA)
    with pytest.raises(MissingInputError, match="manifest"):
        Manifest.load(spark, str(tmp_path))
    Manifest.build(docs_df).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    # One of the three documents is corrupted on purpose.
    tampered_df = docs_df.filter("n_chars in (3, 20, 41)").replace(
        "Text é 20", "text é 20"
    )
    digests_df = tampered_df.select(
        "doc_id", "n_chars", leaf_digest(*LEAF_COLUMNS).alias("row")
    )
    digests_df = digests_df.join(manifest.entries, "doc_id")
    assert collect_by_key(
        manifest.verify(digests_df, "row"), "verified", key="n_chars"
    ) == {3: True, 20: False, 41: True}


def test_differences_reports_missing_added_and_altered_rows(spark):
    def create_docs_df(*id_text_pairs: tuple):
        rows = [(doc_id, "web", None, None, text) for doc_id, text in id_text_pairs]
        return create_summary_df(spark, rows, SCHEMA).withColumns(
            dict.fromkeys(("leaf", "surplus"), lit("extra"))
        )

    docs_df = create_docs_df(
        (1, "same"),
        (2, "lost"),
        (3, None),
        (4, "twice"),
        (4, "twice"),
        (5, "once"),
        (None, "no id"),
    )
    copy_df = create_docs_df(
        (1, "same"),
        (3, ""),
        (4, "twice"),
        *[(5, "once")] * 3,
        (6, "new"),
        (None, "other"),
    )
    manifest = Manifest.build(docs_df)
    assert collect_by_key(
        manifest.differences(copy_df), "change", "n_missing", "n_added", key="doc_id"
    ) == {
        2: ("missing", 1, 0),
        3: ("altered", 1, 1),
        4: ("missing", 1, 0),
        5: ("added", 0, 2),
        6: ("added", 0, 1),
        None: ("altered", 1, 1),
    }
    assert manifest.differences(docs_df).isEmpty()
    assert manifest.differences(create_docs_df()).agg(
        F.sum("n_missing"), F.sum("n_added")
    ).first() == (7, 0)
