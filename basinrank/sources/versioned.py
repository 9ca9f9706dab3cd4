"""A versioned Parquet table that jobs update across runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basinrank.errors import MissingInputError
from basinrank.operators.keyed import (
    last_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from basinrank.sources import files
from basinrank.sources.merging import MergeRule

VERSIONS_SUFFIX = ".versions"
# Tombstone column that marks a change row's key as deleted.
DELETED_COLUMN = "_deleted"
# Compaction waits until it can merge this many versions of similar size.
VERSIONS_PER_MERGE = 4

_COMMITTED = "_COMMITTED"
_LABEL = "_LABEL-"
_KEYS = "_KEYS-"
_RULE = "_RULE-"
_WHOLE = "whole"
_ADDED = "added"
_CHANGED = "changed"


class _Version(NamedTuple):
    """A version identifier. A compacted delta covers all deltas from version number ``since`` onwards."""

    number: int
    revision: int
    kind: str
    since: int | None = None

    @classmethod
    def parse(cls, name: str) -> _Version:
        number, kind, *rest = name.split("-")
        revision, *since = map(int, rest or [0])
        return cls(int(number), revision, kind, *since)

    @property
    def first(self) -> int:
        """The lowest version number that this version supersedes."""
        return 0 if self.kind == _WHOLE else self.since or self.number

    @property
    def name(self) -> str:
        parts = (f"{self.number:08d}", self.kind, self.revision or None, self.since)
        return "-".join(str(part) for part in parts if part is not None)


class VersionedTable:
    """A table stored as numbered Parquet directories, each holding a full snapshot, appended rows or a keyed delta.

    Spark cannot overwrite a path it is reading, and a failed overwrite loses the table. Every write therefore
    goes to a new directory, which becomes visible only once it has a commit marker. Concurrent writers are not
    supported. Directories older than the latest snapshot are never read again and may be expired.
    An optional ``label``, such as the as-of date, is stored with each version.
    """

    def __init__(
        self, spark: SparkSession, path: str, label: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.label = label
        self._written: list[str] = []
        self._recent_states: list[list[str]] = []

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        versions = self._current()
        return versions[-1].number if versions else -1

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest_version() >= 0

    def saved_label(self) -> str | None:
        """Return the label of the latest version, if any."""
        return self._marker(self._current()[-1], _LABEL) if self.exists() else None

    def current_folders(self) -> list[str]:
        """Return the directories of the latest snapshot, if any, and of all subsequent appends and deltas."""
        return [self._folder(version) for version in self._current()]

    def read(self) -> DataFrame:
        """Read the current table with all deltas merged in. Later commits do not affect the returned DataFrame."""
        if not (active_versions := self._current()):
            raise MissingInputError(f"Cannot find a saved version at {self.path}")
        base_df = self.spark.read.parquet(
            *(
                self._folder(version)
                for version in active_versions
                if version.kind != _CHANGED
            )
        )
        if active_versions[-1].kind != _CHANGED:
            return base_df
        changes_df, keys, rule = self._net_changes(
            [version for version in active_versions if version.kind == _CHANGED]
        )
        if rule:
            upserts_df = rule.apply(
                null_safe_semi_join(base_df, changes_df, keys).unionByName(changes_df),
                keys,
            )
        else:
            upserts_df = changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        return null_safe_anti_join(base_df, changes_df, keys).unionByName(upserts_df)

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot. They may be derived from the current version."""
        self._commit(rows, _Version(self.latest_version() + 1, 0, _WHOLE))

    def revise(self, rows: DataFrame) -> None:
        """Commit a full snapshot like ``replace``, but keep the latest version number."""
        latest = self._current()[-1]
        self._commit(rows, _Version(latest.number, latest.revision + 1, _WHOLE))

    def append(self, rows: DataFrame, *partition_columns: str) -> None:
        """Atomically append ``rows`` without rewriting existing data."""
        if any(version.kind == _CHANGED for version in self._current()):
            raise ValueError(
                f"{self.path} is changed by key, so rows must be merged into it"
            )
        self._commit(
            rows, _Version(self.latest_version() + 1, 0, _ADDED), partition_columns
        )

    def merge(
        self, changes_df: DataFrame, keys: Sequence[str], rule: MergeRule | None = None
    ) -> None:
        """Upsert one row per key from ``changes_df``, deleting keys flagged ``_deleted``. Only the delta is written.

        With a ``rule``, a key may have multiple rows, which the rule combines with the existing row. The rule is stored
        with the delta for all readers to apply. Existing rows are read only if the previous delta used a different rule.
        """
        if not (active_versions := self._current()):
            raise MissingInputError(f"Cannot find a saved version at {self.path}")
        if rule and DELETED_COLUMN in changes_df.columns:
            raise ValueError("Changes that are merged by a rule cannot delete keys")
        if (
            active_versions[-1].kind == _CHANGED
            and self._rule(active_versions[-1]) != rule
        ):
            self.revise(self.read())
        if rule:
            changes_df = rule.apply(changes_df, keys)
        elif DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        self._commit(
            changes_df,
            _Version(active_versions[-1].number + 1, 0, _CHANGED),
            keys=keys,
            rule=rule,
        )

    def compact(self) -> None:
        """Run size-tiered compaction, keeping the latest version number.

        Finds the oldest version that is small enough relative to the newer ones and merges them into it.
        Both the number of rewrites per row and the number of versions a reader merges stay logarithmic.
        """
        active_versions = self._current()
        sizes = [
            files.size(self.spark, self._folder(version)) for version in active_versions
        ]
        candidate_indices = range(len(active_versions) - VERSIONS_PER_MERGE + 1)
        eligible_indices = [
            i
            for i in candidate_indices
            if sum(sizes[i:]) >= VERSIONS_PER_MERGE * sizes[i]
        ]
        if eligible_indices and active_versions[eligible_indices[0]].kind != _CHANGED:
            self.revise(self.read())
        elif eligible_indices:
            versions_to_merge = active_versions[eligible_indices[0] :]
            latest = active_versions[-1]
            changes_df, keys, rule = self._net_changes(versions_to_merge)
            compacted_version = latest._replace(
                revision=latest.revision + 1, since=versions_to_merge[0].first
            )
            self._commit(changes_df, compacted_version, keys=keys, rule=rule)

    def expire_own(self, retained_states: int = 2) -> None:
        """Delete this writer's superseded versions, retaining those that readers of its recent states may still need."""
        self._recent_states = [*self._recent_states, self.current_folders()][
            -retained_states - 1 :
        ]
        self.discard_own(set(self._written).difference(*self._recent_states))

    def discard_own(self, paths: Iterable[str]) -> None:
        """Delete the given paths if this writer created them. Expiring data from earlier runs is left to its owner."""
        for path in paths:
            if any(
                f"{path}/".startswith(f"{version_dir}/")
                for version_dir in self._written
            ):
                files.delete(self.spark, path)
                self._written = [
                    version_dir for version_dir in self._written if version_dir != path
                ]

    def _net_changes(
        self, versions: list[_Version]
    ) -> tuple[DataFrame, list[str], MergeRule | None]:
        """Return the net change per key, the key columns and the merge rule. File paths sort in version order."""
        changes_df = self.spark.read.parquet(*map(self._folder, versions))
        keys = self._marker(versions[-1], _KEYS).split(",")
        rule = self._rule(versions[-1])
        net_changes_df = (
            rule.apply(changes_df, keys)
            if rule
            else last_per_key(changes_df, keys, col("_metadata.file_path"))
        )
        return net_changes_df, keys, rule

    def _rule(self, version: _Version) -> MergeRule | None:
        rule_text = self._marker(version, _RULE)
        return MergeRule.parse(rule_text) if rule_text else None

    def _commit(
        self,
        rows: DataFrame,
        version: _Version,
        partition_columns: Sequence[str] = (),
        keys: Sequence[str] = (),
        rule: MergeRule | None = None,
    ) -> None:
        version_dir = self._folder(version)
        rows.write.mode("overwrite").parquet(
            version_dir, partitionBy=list(partition_columns) or None
        )
        for prefix, value in (
            (_LABEL, self.label),
            (_KEYS, ",".join(keys)),
            (_RULE, rule),
        ):
            if value:
                files.touch(self.spark, files.join(version_dir, f"{prefix}{value}"))
        files.touch(self.spark, files.join(version_dir, _COMMITTED))
        self._written.append(version_dir)

    def _folder(self, version: _Version) -> str:
        return files.join(self.path, version.name)

    def _marker(self, version: _Version, prefix: str) -> str | None:
        marker_paths = files.glob(self.spark, self._folder(version), f"{prefix}*")
        return marker_paths[0].rsplit(f"/{prefix}", 1)[1] if marker_paths else None

    def _current(self) -> list[_Version]:
        commit_markers = files.glob(self.spark, self.path, f"[0-9]*/{_COMMITTED}")
        active_versions = []
        for version in sorted(
            _Version.parse(marker.split("/")[-2]) for marker in commit_markers
        ):
            while active_versions and active_versions[-1].number >= version.first:
                active_versions.pop()
            active_versions.append(version)
        return active_versions
