"""Tests for job-specific output columns and the corpus pipeline. All PII and credentials are synthetic."""

import hashlib
import os
import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closecall.llm import jobs, jobs_sql
from closecall.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


def write_corpus(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), "n_replaced": F.lit("x")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_repeated_passages_match_reference_sql(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(jobs_sql.REPEATED_PASSAGES))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(jobs.repeated_passages(spark, data_dir), expected)


def test_secret_findings_include_sha256_digest(spark, tmp_path):
    rows = [(1, f"é token = '{'ab' * 16}' Bearer {'Q' * 20}"), (2, None)]
    base_findings = "assign:2:43,hex:11:43"
    assert sorted(
        map(
            tuple,
            jobs.secret_findings(
                spark, write_corpus(spark, tmp_path, rows, [])
            ).collect(),
        )
    ) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"{base_findings},bearer:52:72",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_default_surrogate_secret_logs_warning(spark, caplog):
    configured_session = spark.newSession()
    configured_session.conf.set(jobs.SURROGATE_SECRET_CONF, "made up")
    assert (
        jobs.get_surrogate_secret(configured_session) == "made up"
        and jobs.SURROGATE_SECRET_CONF not in caplog.text
    )
    assert (
        jobs.get_surrogate_secret(spark) and jobs.SURROGATE_SECRET_CONF in caplog.text
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(rng, 150), ["a", "b", "b", None][i % 4]) for i in range(300)
    ]
    low_quality_rows = [
        (300 + i, generate_text(rng, 100).upper(), "a") for i in range(60)
    ]
    pii_row = (400, f"{generate_text(rng, 150)} write to jo@example.com", "a")
    edge_case_rows = [
        pii_row,
        (401, generate_text(rng, 5000), "a"),
        (402, clean_rows[0][1], "b"),
        clean_rows[0],
    ]
    edge_case_rows += [(500 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(doc_id, 1) for doc_id in [*range(0, 300, 2), 400, 401]] + [
        (300, 0),
        (301, None),
    ]
    data_dir = write_corpus(
        spark, tmp_path, clean_rows + low_quality_rows + edge_case_rows, labels
    )

    docs = jobs.read_corpus_table(spark, data_dir, "documents")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, _, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs[:4]
    )

    assert (
        not filtered.keys() & range(300, 360)
        and len(filtered.keys() & range(300)) >= 297
    )
    assert (
        filtered[0] == 2
        and filtered[402] == 1
        and not deduplicated[402]
        and set(deduplicated.values()) == {1}
    )
    assert deduplicated.keys() & range(300) == filtered.keys() & range(300)
    (changed_row,) = set(stage_outputs[2]) - set(stage_outputs[1])
    assert (
        changed_row.doc_id == 400
        and "jo@example.com" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) in (2, 3)
    assert Counter(row.doc_id for row in stage_outputs[4] if row.piece == 0) == mixed
    assert all(
        zlib.crc32(row.ids) == row.ids_crc32 and row.offset + row.length <= 4096
        for row in stage_outputs[4]
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_pipeline_returns_no_rows_for_empty_or_null_corpus(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).collect()
        == []
    )
