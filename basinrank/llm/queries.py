"""Jobs that apply each corpus operator to a full table in an input directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as Parquet. Models are trained on a subset
of the documents and flag the rest as ``held_out``, so that accuracy can be evaluated from the output. Where a job can
be expressed in SQL, the constant before the function holds the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from basinrank.functions.numeric import fill_null
from basinrank.llm.decontamination import flag_contamination
from basinrank.llm.embeddings import find_near_duplicate_vectors
from basinrank.llm.language_id import LanguageIdentifier
from basinrank.llm.language_model import LanguageModel
from basinrank.llm.manifest import Manifest
from basinrank.llm.minhash import MinHash, cluster_near_duplicates
from basinrank.llm.negatives import mine_hard_negatives
from basinrank.llm.packing import split_into_pieces, pack_pieces
from basinrank.llm.piece_codec import decode_pieces, encode_pieces
from basinrank.llm.quality import QualityClassifier, score_quality
from basinrank.llm.substrings import remove_repeated_passages
from basinrank.llm.tokenization import Vocabulary, count_tokens
from basinrank.llm.toxicity import ToxicityClassifier
from basinrank.operators.lookup import join_sparse
from basinrank.session import limit_arrow_batch_size
from basinrank.sources import files

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
ANCHOR_STRIDE = 50


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table. Every job starts here, so this also limits the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(
        files.require_exists(
            spark, files.join(input_dir, f"{name}.parquet"), f"the {name}"
        )
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is the host and ``lang`` is the path."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(5, 0)
    labels = _read_training_labels(spark, input_dir, "quality", ~held_out)
    docs = join_sparse(
        docs.select("doc_id", "text", "source", "lang"), labels, ["doc_id"], "left"
    )
    scores = score_quality(
        docs, QualityClassifier.fit(docs), col("source"), col("lang"), col("quality")
    )
    return scores.select(
        "doc_id", held_out, "score", "kept", "text_score", "host_score", "path_score"
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on a 90% split, plus a unigram baseline."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(10, 0)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.total).cast("long").alias("train_tokens")
    scores = model.score(docs)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM nodes
), shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER (PARTITION BY id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n_words OR n_words = 1
), sizes AS (
    SELECT id, count(shingle) AS n FROM nodes LEFT JOIN shingles USING (id) GROUP BY id
), common AS (
    SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT common.id, other FROM common JOIN sizes a ON a.id = common.id JOIN sizes b ON b.id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
), {_COMPONENTS_SQL}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM components JOIN sizes USING (id)"""


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingle sets have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(
        read_table(spark, input_dir, "documents"), MinHash(shingle_words=2)
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window."""
    docs = read_table(spark, input_dir, "documents")
    counts = count_tokens(docs, Vocabulary.load(COUNTING_VOCABULARY, tokenizer_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "family")


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its ids."""
    docs = read_table(spark, input_dir, "documents")
    pieces = split_into_pieces(docs, Vocabulary.load(PACKING_VOCABULARY, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


REPEATED_PASSAGE_REMOVALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), spelled AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage FROM placed
), judged AS (
    SELECT doc_id, word, place, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM spelled
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def repeated_passage_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning removed word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(fill_null("text", ""), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, input_dir, "benchmark")).drop(
        "text"
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS point FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(point, lambda x: isfinite(x))) = len(point) AND len(list_filter(point, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.point) = len(b.point) AND a.id <> b.id
    WHERE list_cosine_similarity(a.point, b.point) >= 0.95
), {_COMPONENTS_SQL}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id"""


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster vectors whose cosine similarity is at least 0.95."""
    return find_near_duplicate_vectors(read_table(spark, input_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of an 80% split."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(5, 0)
    classifier = ToxicityClassifier.fit(
        join_sparse(
            docs,
            _read_training_labels(spark, input_dir, "toxic", ~held_out),
            ["doc_id"],
        )
    )
    return classifier.score(docs).select("doc_id", held_out, "score", "predicted")


def document_proofs(
    spark: SparkSession, input_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Return each document's leaf hash and Merkle proof with the dataset root, optionally saving the manifest."""
    manifest = Manifest.build(read_table(spark, input_dir, "documents"))
    if manifest_dir is not None:
        manifest.save(manifest_dir)
    return manifest.proofs().withColumn("root", lit(manifest.root).cast("string"))


HARD_NEGATIVE_TRIPLES_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS point FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_inner_product(a.point, b.point)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id <> b.vec_id WHERE a.vec_id % {ANCHOR_STRIDE} = 0
), positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score QUALIFY rank <= 3"""


def hard_negative_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine the top five positives for every 50th vector, and up to three hard negatives per positive."""
    return mine_hard_negatives(
        read_table(spark, input_dir, "embeddings"), col("vec_id") % ANCHOR_STRIDE == 0
    )


def piece_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the ids and the decoded text."""
    docs = read_table(spark, input_dir, "documents")
    vocabulary = Vocabulary.load(COUNTING_VOCABULARY, tokenizer_dir)
    return decode_pieces(
        encode_pieces(docs, vocabulary).select("doc_id", "ids"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    quality_scores,
    language_model_scores,
    near_duplicate_documents,
    token_counts,
    language_predictions,
    packed_pieces,
    repeated_passage_removals,
    benchmark_contamination,
    near_duplicate_embeddings,
    toxicity_scores,
    document_proofs,
    hard_negative_triples,
    piece_round_trips,
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def _read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str, is_training: Column
) -> DataFrame:
    """Read one label per training document. Conflicting labels resolve to 1."""
    labels = read_table(spark, input_dir, "labels").filter(
        is_training & col(label_col).isin(0, 1)
    )
    return labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col))
