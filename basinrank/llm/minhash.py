"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

Documents that share an LSH band are candidates. The low bits of all MinHash values are packed into a few 64-bit
words, so a candidate pair's similarity can be estimated with a popcount. Pairs that may reach the threshold are
then verified against their full shingle sets.

Pairs are never materialised as rows. They are compared within *cells*, size-bounded partitions of an LSH bucket,
each of which emits only a spanning forest. A first pass connects most members of a large cluster at linear cost.
A second, exhaustive pass covers every candidate pair still in different components, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from basinrank.llm.arrays import (
    list_array_to_matrix,
    slices_by_size,
    counts_to_offsets,
    chain,
    group_sums,
    matrix_to_list_array,
    rolling_reduce,
    sorted_unique,
)
from basinrank.llm.frames import (
    Batches,
    deduplicate_by_key,
    map_batches,
    map_groups,
    text_bytes,
)
from basinrank.llm.graph import EDGES_SCHEMA, smallest_reachable
from basinrank.llm.text import Words
from basinrank.operators.lookup import join_sparse, join_skewed, broadcast_if_small
from basinrank.sources.scratch import checkpoint_as_table

# A document's weight is its shingle count plus a constant, which caps a block at about 512 documents or 3 MB of text.
BLOCK_WEIGHT = 2**19
_DOCUMENT_WEIGHT = 2**10
_FIRST_PASS_BUCKETS = 2
_SHINGLES_PER_CHUNK = 2**15
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>"
_CELL_KEY = ["bucket", "low_block", "high_block"]


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 200,000 for a pair exactly at the threshold, and
    below 1 in 10^8 at a similarity of 0.85. A lower threshold needs more or shorter bands. A candidate pair is
    checked exactly unless its estimate is more than ``margin`` standard errors below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    bits: int = 2
    margin: float = 5.0
    seed: int = 1

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = Words.of([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = rolling_reduce(hashes, self.shingle_words)
        return [
            (
                sorted_unique(shingles[start : stop - self.shingle_words + 1])
                if stop - start >= self.shingle_words
                else rolling_reduce(hashes[start:stop], stop - start)
                ^ np.uint64(stop - start)
            )
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash value under each permutation, rehashed so that its low bits are uniform."""
        n_permutations = self.bands * self.band_rows
        factors, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, n_permutations), dtype=np.uint32
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = counts_to_offsets(sizes)[non_empty]
        permuted = np.empty_like(hashes)
        minima = np.zeros((len(shingle_sets), n_permutations), np.uint64)
        for column, (factor, shift) in enumerate(zip(factors | 1, shifts)):
            np.multiply(hashes, factor, out=permuted)
            permuted += shift
            minima[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return chain(minima, np.arange(n_permutations, dtype=np.uint64))

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words by bit plane, least significant plane first."""
        planes = np.stack(
            [(minima >> bit & 1).astype(bool) for bit in range(self.bits)], axis=1
        )
        planes = np.pad(planes, ((0, 0), (0, 0), (0, -minima.shape[1] % 64)))
        return np.packbits(planes.reshape(len(minima), -1), axis=1).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for chance collisions of the low bits."""
        planes = np.split(left ^ right, self.bits, axis=-1)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes)).sum(axis=-1)
        return 1 - mismatches / (self.bands * self.band_rows * (1 - 0.5**self.bits))

    @property
    def min_estimate(self) -> float:
        """The lowest estimated similarity at which a pair is still checked exactly."""
        threshold = self.min_percent / 100
        p_no_collision = 1 - 0.5**self.bits
        p_mismatch = (1 - threshold) * p_no_collision
        return (
            threshold
            - self.margin
            * (p_mismatch * (1 - p_mismatch) / (self.bands * self.band_rows)) ** 0.5
            / p_no_collision
        )


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is tokenised on ASCII whitespace, and A-Z are lowercased. Two documents share an edge if their shingle
    sets have a Jaccard similarity of at least ``min_percent`` percent. ``component_id`` is the smallest id in the
    connected component, and that document is the one kept.

    Null or blank texts have no shingles and no edges, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped, duplicate ids are deduplicated by keeping the greatest text, and other columns are ignored. Empty
    input gives an empty result.
    """
    return _cluster_texts(
        deduplicate_by_key(docs.select("doc_id", text_bytes())), minhash
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        _cluster_texts(docs.select("doc_id", text_bytes()), minhash)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return join_sparse(docs, duplicate_ids, ["doc_id"], "left_anti")


def _cluster_texts(texts: DataFrame, minhash: MinHash) -> DataFrame:
    sketches = _with_canonical_ids(
        checkpoint_as_table(
            map_batches(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
        )
    )
    canonical = sketches.filter(
        (col("doc_id") == col("original")) & (col("n_shingles") > 0)
    )
    canonical = canonical.select("doc_id", "n_shingles", "bands", "signature")
    members = _colliding_bucket_members(canonical)

    def find_edges(cells: DataFrame, exhaustive: bool) -> DataFrame:
        """Prefilter the cells by signature, then join texts and verify only the documents in a candidate pair."""
        cells = cells.select(*_CELL_KEY, "block", "doc_id", "component").join(
            canonical, "doc_id"
        )
        schema = "bucket long, low_block long, high_block long, block long, doc_id long, component long"
        candidates = map_groups(
            cells, _CELL_KEY, partial(_filter_candidates, minhash, exhaustive), schema
        )
        with_texts = join_sparse(
            texts, checkpoint_as_table(candidates), ["doc_id"]
        ).join(canonical, "doc_id")
        return map_groups(
            with_texts,
            _CELL_KEY,
            partial(_verify_candidates, minhash, exhaustive),
            EDGES_SCHEMA,
        )

    initial_components = smallest_reachable(
        find_edges(_sample_cells(members), exhaustive=False)
    )
    new_edges = find_edges(
        _remaining_cells(_with_components(members, "doc_id", initial_components)),
        exhaustive=True,
    )
    final_components = smallest_reachable(
        new_edges.union(initial_components.toDF("left", "right"))
    )

    groups = _with_components(
        sketches.groupBy("original").count(), "original", final_components
    )
    groups = groups.filter((col("count") > 1) | (col("component") != col("original")))
    clusters = join_skewed(
        sketches.select("doc_id", "n_shingles", "original"),
        groups,
        ["original"],
        "count",
        "left",
    )
    component = coalesce("component", "doc_id")
    return clusters.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        shingle_sets = minhash.shingle_sets(batch["text"].to_pylist())
        minima = minhash.minima(shingle_sets)
        yield (
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            matrix_to_list_array(
                minima.reshape(len(shingle_sets), minhash.bands, -1).sum(axis=2)
            ),
            matrix_to_list_array(minhash.signatures(minima)),
        )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set. Only these canonical documents are searched."""
    duplicates = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    joined = join_skewed(sketches, duplicates, ["digest"], "copies", "left")
    return checkpoint_as_table(
        joined.withColumn("original", coalesce("original", "doc_id")).drop(
            "digest", "copies"
        )
    )


def _colliding_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one, with their ``weight`` and the ``bucket_weight``."""
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    members = sketches.select(explode("bands").alias("bucket"), "doc_id", weight)
    buckets = members.groupBy("bucket").agg(
        F.sum("weight").alias("bucket_weight"), count("*").alias("size")
    )
    colliding_buckets = checkpoint_as_table(
        buckets.filter(col("size") > 1).drop("size")
    )
    return checkpoint_as_table(
        join_skewed(members, colliding_buckets, ["bucket"], "bucket_weight")
    )


def _with_components(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(components).withColumnRenamed("node", column), column, "left"
    )
    return joined.withColumn("component", coalesce("component", column))


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


def _sample_cells(members: DataFrame) -> DataFrame:
    """Build the first-pass cells by hashing each document into one block of each of its largest buckets.

    Blocks from different buckets overlap, which connects clusters that span several blocks.
    """
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("bucket_weight"), "bucket")
    )
    block = _assign_block(_block_count(col("bucket_weight")))
    largest = members.withColumn("rank", rank).filter(
        col("rank") <= _FIRST_PASS_BUCKETS
    )
    return largest.withColumns(
        {
            "low_block": block,
            "high_block": block,
            "block": block,
            "component": col("doc_id"),
        }
    )


def _remaining_cells(members: DataFrame) -> DataFrame:
    """Build cells that cover all pairs in each bucket, except those within its main (highest-weight) component.

    A cell is a pair of blocks. Members of the main component get their own blocks, which are paired only with
    blocks of the other components. Single-component buckets are skipped, and a small bucket is a single block.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        F.max("weight").alias("main_weight"),
        F.sum("weight").alias("total_weight"),
    )
    mixed_buckets = checkpoint_as_table(
        buckets.filter(col("main_weight") < col("total_weight"))
    )
    is_oversized = col("total_weight") > BLOCK_WEIGHT
    in_main = is_oversized & (col("component") == col("main"))
    n_other_blocks = _block_count(col("total_weight") - col("main_weight"))
    n_main_blocks = when(is_oversized, _block_count(col("main_weight"))).otherwise(0)
    block = when(in_main, n_other_blocks + _assign_block(n_main_blocks)).otherwise(
        _assign_block(n_other_blocks)
    )
    n_partner_blocks = when(in_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    return (
        join_skewed(members, mixed_buckets, ["bucket"], "total_weight")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
    )


def _candidate_pairs(
    minhash: MinHash, exhaustive: bool, cell: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs to verify, sorted by left row and then by descending estimate.

    In the exhaustive pass, a pair that shares several buckets is emitted only for its first matching band.
    """
    component, sizes, block = (
        cell[name].to_numpy() for name in ("component", "n_shingles", "block")
    )
    side = (
        np.arange(len(block))
        if cell["low_block"][0] == cell["high_block"][0]
        else block
    )
    left, right = np.nonzero((side[:, None] < side) & (component[:, None] != component))
    signatures = list_array_to_matrix(cell["signature"]).view(np.uint64)
    estimates = minhash.estimate(signatures[left], signatures[right])
    smaller = np.minimum(sizes[left], sizes[right])
    larger = np.maximum(sizes[left], sizes[right])
    pairs = np.flatnonzero(
        (estimates >= minhash.min_estimate)
        & (100 * smaller >= minhash.min_percent * larger)
    )
    if exhaustive:
        bands = list_array_to_matrix(cell["bands"])
        for band in bands.T[: np.argmax(bands[0] == cell["bucket"][0].as_py())]:
            pairs = pairs[band[left[pairs]] != band[right[pairs]]]
    pairs = pairs[np.lexsort((-estimates[pairs], left[pairs]))]
    return left[pairs], right[pairs]


def _filter_candidates(
    minhash: MinHash, exhaustive: bool, cell: pa.Table
) -> list[np.ndarray]:
    rows = np.flatnonzero(
        np.bincount(np.concatenate(_candidate_pairs(minhash, exhaustive, cell)))
    )
    return [
        cell[name].to_numpy()[rows]
        for name in (*_CELL_KEY, "block", "doc_id", "component")
    ]


def _verify_candidates(
    minhash: MinHash, exhaustive: bool, cell: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges between a cell's components by exact Jaccard similarity, skipping pairs already connected."""
    left, right = _candidate_pairs(minhash, exhaustive, cell)
    shingle_sets = minhash.shingle_sets(cell["text"].to_pylist())
    sizes = cell["n_shingles"].to_numpy()
    components, first_rows = np.unique(cell["component"].to_numpy(), return_index=True)
    roots = cell["component"].to_numpy().copy()
    for row, candidates in enumerate(
        np.split(right, np.searchsorted(left, np.arange(1, len(shingle_sets))))
    ):
        max_shingles = 1
        while len(candidates := candidates[roots[candidates] != roots[row]]):
            # Check the best candidate on its own first, since one match often makes the other checks redundant.
            chunk, candidates = np.split(
                candidates, [next(slices_by_size(sizes[candidates], max_shingles)).stop]
            )
            max_shingles = _SHINGLES_PER_CHUNK
            shingles = np.concatenate([shingle_sets[candidate] for candidate in chunk])
            is_shared = (
                shingle_sets[row].take(
                    np.searchsorted(shingle_sets[row], shingles), mode="clip"
                )
                == shingles
            )
            n_shared = group_sums(is_shared, counts_to_offsets(sizes[chunk]))
            matches = chunk[
                100 * n_shared
                >= minhash.min_percent * (sizes[row] + sizes[chunk] - n_shared)
            ]
            if len(matches):
                merged_roots = roots[[row, *matches]]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return components, roots[first_rows]
