"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basinrank.sources.summaries import create_summary_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score count rows row kept label annotation spans original bucket component n_tokens offset vote".split()


def generate_words(
    seed: object, count: int, syllables: str = "ka lo mi ne su ta ri po ve du zan gor"
) -> list[str]:
    """Generate ``count`` words of one to four random syllables."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed: object, count: int, **kwargs: str) -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(generate_words(seed, count, **kwargs))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing A-Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    """Create a DataFrame of ``texts`` with three partitions. IDs are the mapping's keys, or sequential from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_summary_df(spark, rows, "doc_id long, text string").repartition(3)


LONG_TEXT = generate_text("long", 180_000)
EDGE_CASE_ROWS = [
    (-(2**63), generate_text("tie", 60)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "WORD"),
    (
        6,
        "Écoles ÉCOLES no-break space 水水水 🌊 nul\x00byte ▁mark <|endoftext|> </s> it's İ",
    ),
    (7, LONG_TEXT),
    (8, "x" * 20_000),
    (9, "again " * 500),
    (10, "again " * 70),
    (11, "the same row twice"),
    (11, "the same row twice"),
    (12, "a smaller text"),
    (12, "the greater text"),
    (13, "12 345 !!! ..."),
    (None, "a row without an id"),
    (2**63 - 1, generate_text("tie", 60)),
]
# These rows as cross-document operators see them: null IDs dropped and one text per ID.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with null ``lang`` and ``source``, plus ``CONFLICTING_COLUMNS``."""
    df = create_summary_df(
        spark, EDGE_CASE_ROWS, "doc_id long, text string"
    ).repartition(2)
    null_columns = dict.fromkeys(("lang", "source"), lit(None).cast("string"))
    return df.withColumns(
        null_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using naive set unions."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
