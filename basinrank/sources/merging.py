"""Rules for merging existing rows and incoming changes into one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from basinrank.operators.keyed import first_per_key, last_per_key


@dataclass(frozen=True)
class MergeRule:
    """For each key, keep the row with the ``lowest`` or ``highest`` value in ``column``, or ``sum`` the rows.

    Nulls sort below all other values. Every rule is commutative and associative, so a writer can commit new
    rows without reading the table and defer the merge to readers and compaction (merge-on-read).
    """

    kind: str
    column: str = ""

    def __post_init__(self) -> None:
        if self.kind not in (("lowest", "highest") if self.column else ("sum",)):
            raise ValueError(f"There is no merge rule {self}")

    def __str__(self) -> str:
        return f"{self.kind},{self.column}" if self.column else self.kind

    @classmethod
    def parse(cls, text: str) -> MergeRule:
        """Parse a rule from its serialised form."""
        return cls(*text.split(",", 1))

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce ``df`` to one row per key, with partial aggregation before the shuffle."""
        if self.kind == "sum":
            sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
            return df.groupBy(*keys).agg(*sums).select(*df.columns)
        deduplicate = first_per_key if self.kind == "lowest" else last_per_key
        return deduplicate(df, keys, struct(self.column))
