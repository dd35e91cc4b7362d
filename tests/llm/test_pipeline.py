"""Tests for the pipeline end to end, and for each stage on edge-case and empty input."""

import hashlib

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from seepmeter.llm import queries
from seepmeter.llm.__main__ import main
from seepmeter.plans.staging import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_outputs = []

    def capture_stage_output(df, stage_name):
        stage_outputs.append(stage(df, stage_name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", capture_stage_output)
    tokens_df = corpus_pipeline.run(spark, sample_dir)
    docs = queries.read(spark, sample_dir, "documents")
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    quality_filtered, lang_filtered, deduped, mixed = (
        collect_rows(df, "doc_id", "text") for df in stage_outputs[:-1]
    )
    raw = collect_rows(docs, "doc_id", "text")
    assert (
        set(raw)
        > set(quality_filtered)
        >= set(lang_filtered)
        > set(deduped)
        > set(mixed)
    )

    grades = dict(
        queries.labels_to_ratings(queries.read(spark, sample_dir, "labels")).collect()
    )
    retained_grades = [
        grades[doc_id] for doc_id, _ in lang_filtered if doc_id in grades
    ]
    assert queries.JUNK not in retained_grades
    assert retained_grades.count(queries.CLEAN) >= 0.99 * list(grades.values()).count(
        queries.CLEAN
    )
    assert len({text for _, text in deduped}) == len(deduped)
    assert len(mixed) == pytest.approx(len(deduped), rel=0.15) and len(mixed) > len(
        set(mixed)
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    ]
    assert sorted(collect_rows(tokens_df, "doc_id", "decoded_sha256")) == sorted(
        digests
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, data_root, name, apply):
    data_dir = str(data_root / "sf0.001")
    edge_case_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS, -10), (None, "no id")] * 2
    )
    sample_df = queries.read(spark, data_dir, "documents")
    docs = with_conflicting_columns(
        sample_df.unionByName(edge_case_df, allowMissingColumns=True)
    )
    result_df = stage(apply(spark, docs, data_dir), name)
    if name == "bpe_encoding":
        assert result_df.count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes
        assert result_df.subtract(docs).isEmpty() and result_df.count() > 100
    expected_blank_counts = {
        "quality_classifier": 0,
        "language_id": 0,
        "simhash_near_dedup": 1,
    }
    if name in expected_blank_counts:
        assert (
            result_df.where(col("doc_id").between(-10, -8)).count()
            == expected_blank_counts[name]
        )
    empty_result_df = apply(spark, stage(docs.limit(0), "nothing"), data_dir)
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


def test_cli_runs_query(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "texts")
    main(["page_texts", "--data", data_dir, "--output", output_dir])
    assert (
        spark.read.parquet(output_dir).count()
        == queries.read(spark, data_dir, "pages").count()
    )
