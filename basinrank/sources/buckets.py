"""Hash-bucketed storage for a large table that grows in batches, so each batch reads only the buckets it needs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from basinrank.sources import files
from basinrank.sources.summaries import create_summary_df
from basinrank.sources.versioned import VersionedTable

# Changing this would invalidate the key-to-bucket mapping of every existing table.
NUM_BUCKETS = 128
MAX_PARTS = 32

_PART_PATH_PATTERN = re.compile(r"/([^/]+)/is_whole=(\w+)/bucket=(\d+)$")


class BucketedTable:
    """A table hash-bucketed by ``key``. Each version appends a part to some buckets, or compacts their parts into one."""

    def __init__(self, versions: VersionedTable, key: str, schema: str) -> None:
        self.versions = versions
        self._key = key
        self._schema = schema

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of ``rows``."""
        return [
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]

    def read(self, buckets: Iterable[int] = range(NUM_BUCKETS)) -> DataFrame:
        """Read the given buckets without opening any other files."""
        spark, parts = self.versions.spark, self._parts()
        paths = [
            files.escape_glob(path) for bucket in buckets for path in parts[bucket]
        ]
        if not paths:
            return create_summary_df(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*paths, recursiveFileLookup=True)

    def append(
        self, rows: DataFrame, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append ``rows`` as one version, rewriting any affected bucket that reaches ``MAX_PARTS`` with ``compact``.

        The new rows are not shuffled. Each input partition writes one file per bucket, so it should span few buckets.
        """
        parts = self._parts()
        buckets_to_compact = [
            bucket
            for bucket in self.buckets_of(rows)
            if len(parts[bucket]) + 1 >= MAX_PARTS
        ]
        needs_compaction = self._bucket().isin(buckets_to_compact)
        partition_cols = {"is_whole": needs_compaction, "bucket": self._bucket()}
        output = rows.filter(~needs_compaction).withColumns(partition_cols)
        if buckets_to_compact:
            compacted = compact(
                self.read(buckets_to_compact).unionByName(rows.filter(needs_compaction))
            )
            output = output.unionByName(
                compacted.withColumns(partition_cols).hint("rebalance", "bucket")
            )
        self.versions.append(output, "is_whole", "bucket")
        self.versions.discard_own(
            path for bucket in buckets_to_compact for path in parts[bucket]
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), NUM_BUCKETS)

    def _parts(self) -> dict[int, list[str]]:
        """Return the current part directories of each bucket."""
        committed_versions = {
            folder.rsplit("/", 1)[1] for folder in self.versions.current_folders()
        }
        parts = defaultdict(list)
        for path in files.glob(
            self.versions.spark, self.versions.path, "[0-9]*/is_whole=*/bucket=*"
        ):
            path_match = _PART_PATH_PATTERN.search(path)
            version, is_compacted, bucket = path_match.groups()
            if version in committed_versions:
                if is_compacted == "true":
                    parts[int(bucket)].clear()
                parts[int(bucket)].append(self.versions.path + path_match[0])
        return parts
