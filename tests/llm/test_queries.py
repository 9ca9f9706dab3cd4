"""Test the corpus jobs on the sample tables, against their reference SQL or by accuracy on held-out documents."""

from __future__ import annotations

import math
import runpy
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import avg, expr
from pyspark.sql import udf

from basinrank import cli
from basinrank.llm import queries
from basinrank.operators import lookup
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_table

TABLES = ("documents", "labels", "benchmark", "embeddings")


def in_fold(doc_id: int, num_folds: int, fold_index: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold_index


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    pq.write_table(
        pa.table({"doc_id": list(EDGE_CASE_TEXTS), "text": EDGE_CASE_TEXTS.values()}),
        input_dir / "documents.parquet",
    )
    vectors = [
        [1, 0],
        [1, 0.3],
        [1, 0.6],
        [2, 0],
        [-1, 0],
        None,
        [0, 0],
        [0, 0],
        [1, None],
        [math.inf, 0],
    ]
    embeddings = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    labels = pa.array([0, 0, 1, 0, 1, 0, 0, 1, 1, None])
    pq.write_table(
        embeddings.append_column("label", labels), input_dir / "embeddings.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.repeated_passage_removals, queries.REPEATED_PASSAGE_REMOVALS_SQL),
        (queries.near_duplicate_embeddings, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL),
        (queries.hard_negative_triples, queries.HARD_NEGATIVE_TRIPLES_SQL),
    ],
    ids=["documents", "passages", "embeddings", "negatives"],
)
@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, job, statement, data, request):
    conn = duckdb.connect()
    input_dir = request.getfixturevalue(data)
    for name in ("documents", "embeddings"):
        conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    assert_same_table(job(spark, input_dir), conn.sql(statement).to_arrow_table())


@pytest.mark.parametrize(
    ("job", "fold", "truth", "is_right"),
    [
        (queries.quality_scores, (5, 0), "labels", "kept = (quality = 1)"),
        (queries.language_predictions, (4, 2), "documents", "lang_pred = lang"),
        (queries.toxicity_scores, (5, 0), "labels", "predicted = toxic"),
        (queries.language_model_scores, (10, 0), "documents", "score > base_score"),
    ],
    ids=["quality", "language", "toxicity", "likelihood"],
)
def test_held_out_accuracy(spark, sample_dir, job, fold, truth, is_right):
    predictions_df = job(spark, sample_dir)
    assert all(
        row.held_out == in_fold(row.doc_id, *fold) for row in predictions_df.collect()
    )
    held_out_df = predictions_df.where("held_out").join(
        queries.read_table(spark, sample_dir, truth), "doc_id"
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] > 0.93


def test_held_out_toxicity_recall_and_false_positive_rate(spark, sample_dir):
    input_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.88 and positive_rate_by_label[0] <= 0.01


@pytest.mark.parametrize(
    ("job", "fold", "table", "wrong"),
    [
        (queries.quality_scores, (5, 0), "labels", {"quality": 0}),
        (queries.toxicity_scores, (5, 0), "labels", {"toxic": 1}),
        (queries.language_predictions, (4, 2), "documents", {"lang": "xx"}),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, job, fold, table, wrong
):
    for name in ("documents", "labels"):
        source_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = [
            row | wrong if name == table and in_fold(row["doc_id"], *fold) else row
            for row in source_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    assert_same_table(job(spark, str(tmp_path)), job(spark, sample_dir))


def test_contamination_flags_exactly_the_documents_with_benchmark_ngrams(
    spark, sample_dir
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = "".join(
            character if character.isalnum() else " " for character in text.lower()
        ).split()
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    flagged_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged_rows} == {
        doc["doc_id"] for doc in docs if benchmark_ngrams & extract_ngrams(doc["text"])
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_documents,
        queries.repeated_passage_removals,
        queries.benchmark_contamination,
    ],
)
def test_result_is_unchanged_when_lookups_exceed_broadcast_limit(
    spark, sample_dir, job, monkeypatch
):
    expected = job(spark, sample_dir).toArrow()
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 640)
    assert_same_table(job(spark, sample_dir), expected)


def test_empty_document_checksum_equals_eos_token_checksum(spark, tmp_path):
    spark.sql("SELECT 7L AS doc_id, string(null) AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.packed_pieces(spark, str(tmp_path)).collect() == [
        (7, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)
    ]


def test_jobs_handle_empty_tables_and_udfs_unpickle_without_package(
    spark, sample_dir, tmp_path, monkeypatch
):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    captured_udfs = []
    original_wrap = udf._wrap_function
    monkeypatch.setattr(
        udf,
        "_wrap_function",
        lambda *args: captured_udfs.append(args[1]) or original_wrap(*args),
    )
    for job in queries.JOBS:
        assert job(spark, str(tmp_path)).collect() == []

    unpickle_script = "import pickle, sys; sys.modules['basinrank'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(captured_udfs),
        check=True,
        timeout=60,
    )
    assert len(captured_udfs) > len(queries.JOBS)


@pytest.mark.parametrize(
    "job",
    [queries.token_counts, queries.language_predictions],
    ids=["tokens", "language"],
)
def test_scoring_plan_has_pruned_columns_single_udf_and_no_shuffle(
    spark, sample_dir, job
):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_saves_job_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "llm",
            "token_counts",
            "--input-dir",
            sample_dir,
            "--save",
            f"{tmp_path}/counts",
        ],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("basinrank.llm", run_name="__main__")
    counts = pq.read_table(tmp_path / "counts").to_pandas()
    assert counts["over_limit"].any() and counts["over_limit"].equals(
        counts["n_tokens"] > 4096
    )
