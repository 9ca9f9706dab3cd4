"""Merkle manifest of a dataset: a root hash that commits to every document, with a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots. Trees are stored as
*blocks*, aligned subtrees of a few levels in van Emde Boas order. The roots of one *tier* of blocks are the leaves
of the next, until a single block remains. Work is partitioned by block, so skew across sources is not a problem.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from basinrank.functions.numeric import as_column, fill_null
from basinrank.llm.frames import Batches, map_batches, union_all
from basinrank.llm.tree_layout import DIGEST_DTYPE, SubtreeLayout, ProofStep
from basinrank.operators.ordering import with_position
from basinrank.sources import files
from basinrank.sources.scratch import pin_result, checkpoint_as_table
from basinrank.sources.summaries import create_summary_df

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_BLOCKS_SCHEMA = "tree string, block long, width long, leaves long, height int, root string, nodes binary"
_HEADER_SCHEMA = "root string, fanout int, block_height int"
# Name of the top-level tree over the subroots. It cannot collide with a source's tree name.
_TOP_TREE = ""
_PROOFS_PER_BATCH = 256


@dataclass(frozen=True)
class TreeShape:
    """Number of children per node and of levels per block. Only ``fanout`` affects the digests."""

    fanout: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_height < 1:
            raise ValueError(
                "A tree needs a fanout of at least 2 and blocks of at least one level"
            )

    @property
    def block_leaves(self) -> int:
        """The number of leaves in a full block."""
        return self.fanout**self.block_height

    def height_for(self, width: int) -> int:
        """Return the height of the blocks over ``width`` nodes: ``block_height``, or less if the root is lower."""
        return sum(self.fanout**level < width for level in range(self.block_height))


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = (as_column(field).cast("string") for field in fields)
    encoded = (
        fill_null(concat(octet_length(text).cast("string"), lit(":"), text), "-")
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only for the recorded leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` with its per-document ``entries``, per-source ``subroots`` and ``blocks`` of digests."""

    root: str | None
    shape: TreeShape
    entries: DataFrame
    subroots: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = LEAF_COLUMNS,
        shape: TreeShape = TreeShape(),
        **metadata: Column,
    ) -> Manifest:
        """Build a manifest over the ``fields`` of all documents. Texts of any length are hashed before any shuffle.

        Each entry has ``doc_id``, ``source``, ``leaf``, its ``position`` in its source's tree, and the ``metadata``
        columns, which are not hashed. Leaves are sorted by id and sources in byte order, nulls first. A trailing
        group of fewer than ``fanout`` nodes is still hashed, even if it has only one, but a single-node tree is its
        own root.

        Every row becomes a leaf, including rows with a null or duplicate id; ties are ordered by digest. Null and
        empty strings hash differently, and other columns are ignored. Empty input gives no entries and a None root.
        """
        spark = docs.sparkSession
        source = col("source").cast("string").alias("source")
        columns = [
            leaf_digest(*fields).alias("leaf"),
            *(column.alias(name) for name, column in metadata.items()),
        ]
        leaves = docs.select("doc_id", source, *columns).withColumn(
            "tree", _source_to_tree_name()
        )
        entries = pin_result(
            spark, partial(_with_node_positions, leaves, ["doc_id", "leaf"])
        )
        blocks = _hash_tiers(entries.withColumnRenamed("leaf", "digest"), shape)

        source_roots = blocks.filter(_is_top_block(shape)).select(
            _tree_name_to_source(), col("root").alias("subroot")
        )
        subroots = pin_result(
            spark,
            partial(
                _with_node_positions,
                source_roots.withColumn("tree", lit(_TOP_TREE)),
                ["source"],
            ),
        )
        top_blocks = _hash_tiers(subroots.withColumnRenamed("subroot", "digest"), shape)
        (root,) = top_blocks.filter(_is_top_block(shape)).agg(F.max("root")).first()
        tables = (table.drop("tree", "width") for table in (entries, subroots))
        return cls(root, shape, *tables, blocks.unionByName(top_blocks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a saved manifest."""
        header_path = files.require_exists(
            spark, files.join(path, "head"), "the manifest"
        )
        root, *shape = (
            spark.read.schema(_HEADER_SCHEMA).json(header_path, mode="FAILFAST").first()
        )
        tables = (
            spark.read.parquet(files.join(path, name))
            for name in ("entries", "subroots", "blocks")
        )
        return cls(root, TreeShape(*shape), *tables)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be loaded."""
        for name, table in (
            ("entries", self.entries),
            ("subroots", self.subroots),
            ("blocks", self.blocks),
        ):
            table.write.parquet(files.join(path, name))
        header = [(self.root, self.shape.fanout, self.shape.block_height)]
        create_summary_df(self.entries.sparkSession, header, _HEADER_SCHEMA).write.json(
            files.join(path, "head")
        )

    def proofs(self, entries: DataFrame | None = None) -> DataFrame:
        """Add or replace the ``subroot`` and ``proof`` columns on the given entries (all entries by default).

        A proof lists the siblings ``before`` and ``after`` the path at each level from the leaf to the root. Proofs
        are kilobytes long, so they are materialised only after the last shuffle.
        """
        entries = (self.entries if entries is None else entries).drop(
            "subroot", "proof"
        )
        in_top_tree = col("tree") == _TOP_TREE
        empty_proof = create_summary_df(
            entries.sparkSession,
            [(_TOP_TREE, [])],
            f"tree string, proof {_PROOF_SCHEMA}",
        )
        sources = _with_proofs(
            self.subroots,
            lit(_TOP_TREE),
            self.blocks.filter(in_top_tree),
            empty_proof,
            self.shape,
        )
        subroot_proofs = sources.select(_source_to_tree_name().alias("tree"), "proof")
        return _with_proofs(
            entries,
            _source_to_tree_name(),
            self.blocks.filter(~in_top_tree),
            subroot_proofs,
            self.shape,
        )

    def verify(self, entries: DataFrame, claimed_leaf: Column | str) -> DataFrame:
        """Verify each claimed leaf against the manifest's root.

        Returns the output of ``proofs`` plus the manifest's ``root``, the ``folded_root`` recomputed from the
        claimed leaf, and ``verified``, which is true if the two match.
        """
        root_columns = {
            "root": lit(self.root).cast("string"),
            "folded_root": root_from_proof(claimed_leaf),
        }
        with_roots = self.proofs(entries).withColumns(root_columns)
        return with_roots.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def differences(
        self, docs: DataFrame, fields: Sequence[str] = LEAF_COLUMNS
    ) -> DataFrame:
        """Diff a copy of the dataset against the entries, returning one row per mismatched ``doc_id``.

        Unlike inclusion proofs, this also detects missing documents. ``n_missing`` counts the id's entries with no
        matching row, and ``n_added`` its rows with no matching entry. ``change`` is ``missing``, ``added``, or
        ``altered`` if both apply. Only digests are shuffled, and duplicate rows are pre-aggregated. A null id is
        treated like any other, other columns are ignored, and an exact copy returns no rows.
        """
        surplus = col("surplus")
        expected = self.entries.select("doc_id", "leaf", lit(-1).alias("surplus"))
        actual = docs.select("doc_id", leaf_digest(*fields), lit(1))
        diff = (
            expected.union(actual)
            .groupBy("doc_id", "leaf")
            .agg(F.sum(surplus).alias("surplus"))
            .filter(surplus != 0)
        )
        count_exprs = {
            "n_missing": greatest(-surplus, lit(0)),
            "n_added": greatest(surplus, lit(0)),
        }
        counts = diff.groupBy("doc_id").agg(
            *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
        )
        change = (
            when(col("n_added") == 0, "missing")
            .when(col("n_missing") == 0, "added")
            .otherwise("altered")
        )
        return counts.select("doc_id", change.alias("change"), *count_exprs)


def _source_to_tree_name() -> Column:
    """Encode the nullable ``source`` as a non-null tree name that can be used as a join key."""
    return fill_null(concat(lit("="), "source"), "-")


def _tree_name_to_source() -> Column:
    return when(col("tree") != "-", substr("tree", lit(2))).alias("source")


def _is_top_block(shape: TreeShape) -> Column:
    return col("width") <= shape.block_leaves


def _block_index(position: Column, shape: TreeShape) -> Column:
    return call_function("div", position, lit(shape.block_leaves))


def _with_node_positions(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``position`` in its tree and the ``width`` of its level."""
    # A unique id as the last sort key lets range partitioning spread duplicate rows across partitions.
    with_row_id = nodes.withColumn("_copy", monotonically_increasing_id())
    ranked = with_position(with_row_id, [*order, "_copy"], ["tree"])
    return ranked.select(
        *nodes.columns,
        (col("position") - 1).alias("position"),
        col("group_rows").alias("width"),
    )


def _hash_tiers(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the blocks of every tree bottom-up from the positioned digests, one tier at a time."""
    sorted_digests = array_sort(collect_list(struct("position", "digest")))["digest"]
    tiers = []
    while not tiers or not nodes.isEmpty():
        grouped = nodes.groupBy(
            "tree", _block_index(col("position"), shape).alias("block"), "width"
        )
        grouped = grouped.agg(unhex(concat_ws("", sorted_digests)).alias("digests"))
        hashed = map_batches(grouped, partial(_hash_blocks, shape), _BLOCKS_SCHEMA)
        tiers.append(checkpoint_as_table(hashed.withColumn("tier", lit(len(tiers)))))
        width = _block_index(col("width") - 1, shape) + 1
        roots = (
            tiers[-1]
            .filter(~_is_top_block(shape))
            .select("tree", "block", width, "root")
        )
        nodes = roots.toDF("tree", "position", "width", "digest")
    return union_all(tiers)


def _hash_blocks(shape: TreeShape, batches: Batches) -> Iterator[tuple]:
    def hash_block(width: int, digests: bytes) -> tuple:
        leaves = np.frombuffer(digests, DIGEST_DTYPE)
        layout = SubtreeLayout(shape.fanout, shape.height_for(width), len(leaves))
        nodes = layout.build(leaves)
        return layout.leaves, layout.height, nodes[0].tobytes().hex(), nodes.tobytes()

    for batch in batches:
        blocks = map(
            hash_block, batch["width"].to_pylist(), batch["digests"].to_pylist()
        )
        yield batch["tree"], batch["block"], batch["width"], *map(list, zip(*blocks))


def _with_proofs(
    df: DataFrame,
    tree: Column,
    blocks: DataFrame,
    root_proofs: DataFrame,
    shape: TreeShape,
) -> DataFrame:
    """Add the root of each row's ``tree`` as ``subroot``, and a ``proof`` that ends with that root's own proof.

    Proofs propagate top-down through the tiers, starting from ``root_proofs``: each block receives the proof of its
    own root once and extends it for its leaves.
    """

    def propagate_proofs(
        children: DataFrame, tree: Column, parents: DataFrame
    ) -> DataFrame:
        keyed = children.select(
            tree, _block_index(col("position"), shape), struct("*")
        ).toDF("tree", "block", "row")
        grouped = keyed.groupBy("tree", "block").agg(collect_list("row").alias("rows"))
        schema = StructType.fromDDL(f"subroot string, proof {_PROOF_SCHEMA}").add(
            keyed.schema["row"]
        )
        proofs = map_batches(
            grouped.join(parents, ["tree", "block"]),
            partial(_extract_proofs, shape),
            schema,
        )
        return proofs.select("row.*", "subroot", "proof")

    parents = None
    for tier in reversed(range((blocks.agg(F.max("tier")).first()[0] or 0) + 1)):
        tier_blocks = blocks.filter(col("tier") == tier)
        proofs = (
            tier_blocks.filter(_is_top_block(shape))
            .withColumn("subroot", col("root"))
            .join(root_proofs, "tree")
        )
        if parents is not None:
            inner = tier_blocks.filter(~_is_top_block(shape))
            roots = propagate_proofs(
                inner.select("tree", col("block").alias("position")),
                col("tree"),
                parents,
            )
            proofs = proofs.unionByName(
                inner.join(
                    roots.withColumnRenamed("position", "block"), ["tree", "block"]
                )
            )
        parents = proofs
    return propagate_proofs(df, tree, parents)


def _extract_proofs(shape: TreeShape, batches: Batches) -> Iterator[tuple]:
    def iter_proofs(blocks: pa.RecordBatch) -> Iterator[tuple[str, list[ProofStep]]]:
        for rows, block in zip(blocks["rows"], blocks.drop_columns("rows").to_pylist()):
            layout = SubtreeLayout(shape.fanout, block["height"], block["leaves"])
            leaf_indices = rows.values.field("position").to_numpy() % shape.block_leaves
            block_proof = [
                (step["before"].encode(), step["after"].encode())
                for step in block["proof"]
            ]
            for steps in layout.siblings(
                np.frombuffer(block["nodes"], DIGEST_DTYPE), leaf_indices
            ):
                yield block["subroot"], steps + block_proof

    for batch in batches:
        rows, proofs = batch["rows"].flatten(), iter_proofs(batch)
        for start in range(0, len(rows), _PROOFS_PER_BATCH):
            yield *map(list, zip(*islice(proofs, _PROOFS_PER_BATCH))), rows[
                start : start + _PROOFS_PER_BATCH
            ]
