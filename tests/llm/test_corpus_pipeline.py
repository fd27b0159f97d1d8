"""Tests that every corpus pipeline stage takes effect on typical, edge-case and empty input."""

import pytest

import corpus_pipeline
from rowtide.llm import queries
from rowtide.llm.queries_sql import EXACT_DUPLICATE_GROUPS, NEAR_DUPLICATE_GROUPS
from rowtide.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_rows,
    fetch_sql_rows,
)


def stage_results(spark, docs, data_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.columns == docs.columns for result in results[:-1])
    return results[1:]


def fetch_kept_doc_ids(query, docs):
    return fetch_sql_rows(f"SELECT doc_id FROM ({query}) WHERE kept", documents=docs)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    filtered, exact_deduped, near_deduped, mixed, packed = stage_results(
        spark, docs, sample_dir
    )
    non_toxic = queries.score_toxicity(spark, sample_dir).filter("predicted = 0")
    assert collect_sorted_rows(filtered, "doc_id") == collect_sorted_rows(
        non_toxic, "doc_id"
    )
    assert collect_sorted_rows(exact_deduped, "doc_id") == fetch_kept_doc_ids(
        EXACT_DUPLICATE_GROUPS, filtered
    )
    assert collect_sorted_rows(near_deduped, "doc_id") == fetch_kept_doc_ids(
        NEAR_DUPLICATE_GROUPS, exact_deduped
    )
    assert (
        docs.count() > filtered.count() > exact_deduped.count() > near_deduped.count()
    )
    n_words = [
        sum(len(row.text.split()) for row in df.collect())
        for df in (near_deduped, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], abs=10)
    assert mixed.filter("n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(
        packed.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(mixed, "doc_id")
    columns = ("doc_id", "start", "ids_crc32")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir), *columns
    ) == collect_sorted_rows(packed, *columns)


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    *_, near_deduped, _, packed = stage_results(
        spark, documents(spark, EDGE_CASE_ROWS), sample_dir
    )
    assert {row.doc_id for row in near_deduped.collect()} == {3, 4, 6, -7, 2**62, 9}
    assert {row.doc_id for row in packed.collect()} == {4, 6, -7, 2**62, 9}


def test_all_stages_handle_empty_input(spark, sample_dir):
    assert all(
        result.isEmpty()
        for result in stage_results(spark, documents(spark, []), sample_dir)
    )


def test_cli_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    def fail(*_args):
        raise RuntimeError("this stage was run")

    *_, (mix_name, mix_stage), (pack_name, pack_stage) = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(mix_name, mix_stage), (pack_name, fail)]
    )
    with pytest.raises(RuntimeError, match="this stage was run"):
        corpus_pipeline.main([sample_dir, str(tmp_path)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(mix_name, fail), (pack_name, pack_stage)]
    )
    corpus_pipeline.main([sample_dir, str(tmp_path)])
    assert " 256|" in capsys.readouterr().out
