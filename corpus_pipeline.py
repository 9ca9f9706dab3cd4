"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. All but the last preserve
their input columns. Null and duplicate handling follows each stage's operator: the first stage drops texts that
are null or have no letters, and the second resolves rows with a null or duplicate ``doc_id``. Stages can run
standalone, so each one limits the Arrow batch size unless the session already sets a limit.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from basinrank.llm.decontamination import drop_contaminated
from basinrank.llm.language_id import LanguageIdentifier
from basinrank.llm.minhash import drop_near_duplicates
from basinrank.llm.packing import split_into_pieces, pack_pieces
from basinrank.llm.queries import PACKING_VOCABULARY, read_table
from basinrank.llm.substrings import remove_repeated_passages
from basinrank.llm.tokenization import Vocabulary
from basinrank.session import limit_arrow_batch_size
from basinrank.sources.scratch import pin_result, release_checkpoint

# A text split evenly between two languages scores about 0.5 for each and should be kept.
MIN_LANGUAGE_SCORE = MIN_KNOWN_LETTERS = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' own labels, and drop texts in an unknown language or script.

    If no document is labelled, there is no training data and only texts without letters are dropped. Texts are
    never truncated, all columns are preserved regardless of name, and empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = identifier.predict(_protect_columns(docs))
    is_known = (col("known_share") >= MIN_KNOWN_LETTERS) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_columns(predictions_df.filter(is_known), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar, keeping the smallest ID in each group.

    Null and empty texts are all kept. Texts are never truncated, all columns are preserved regardless of name, and
    empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return _restore_columns(drop_near_duplicates(_protect_columns(docs)), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, update ``n_chars``, and drop documents that lose every word.

    Null and empty texts are all kept. Texts are searched in full, all columns are preserved regardless of name, and
    empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    protected_df = _protect_columns(docs)
    has_removals = col("n_removed") > 0
    remaining_df = remove_repeated_passages(protected_df).filter(
        ~has_removals | (col("n_removed") < col("n_words"))
    )
    if "n_chars" in docs.columns:
        field = protected_df.schema[docs.columns.index("n_chars")]
        n_chars = when(has_removals, length("text").cast(field.dataType)).otherwise(
            col(field.name)
        )
        remaining_df = remaining_df.withColumn(field.name, n_chars)
    return _restore_columns(remaining_df, docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are all kept. Texts are searched in full, all columns are preserved regardless of name, and
    empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return _restore_columns(
        drop_contaminated(
            _protect_columns(docs), read_table(spark, sf_dir, "benchmark")
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each piece, with its token IDs, a position in a 2,048-token sequence.

    A null or empty text yields only the end token, and a very long text is split into many pieces. Other columns are
    ignored regardless of name, and empty input gives empty output.
    """
    limit_arrow_batch_size(spark)
    return pack_pieces(split_into_pieces(docs, Vocabulary.load(PACKING_VOCABULARY)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to the shared directory.

    Once a stage's result is written, its intermediate tables and the previous checkpoint are deleted. Only the final
    result is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = pin_result(spark, partial(stage, spark, docs, sf_dir))
        release_checkpoint(docs)
        docs = result_df
    return docs


def _protect_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` so that an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select only the columns of ``docs`` from ``df``, restoring their original names and order."""
    return df.select(*_protect_columns(docs).columns).toDF(*docs.columns)
