"""End-to-end tests for the corpus pipeline. The email address in the test corpus is synthetic."""

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import replace_words, generate_text
from tripflow.llm.corpus import Corpus
from tripflow.workspace import materialize


def run_pipeline_stages(spark, docs, corpus_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(
                stage(spark, results[-1] if results else docs, corpus_dir), name
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_output_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n) for n in range(60)}
    low_quality = {n: generate_text(n).replace(" ", "### ") for n in range(60, 90)}
    duplicates = {100: generate_text(1), 101: replace_words(generate_text(2), [99])}
    contaminated = {
        102: f"{generate_text(102)} {replace_words(generate_text(500, 30), [10, 20])}"
    }
    pii = {103: f"{generate_text(103)} Write to kim [at] example [dot] org."}
    docs = [
        (n, text, f"source{n % 4}")
        for n, text in (clean | low_quality | duplicates | contaminated | pii).items()
    ]
    corpus_dir = samples.write_corpus(
        tmp_path,
        docs,
        [(n, int(n in clean), 0) for n in range(90)],
        [(1, generate_text(500, 30))],
    )

    *stage_outputs, blocks = run_pipeline_stages(
        spark, Corpus(spark, corpus_dir).documents(), corpus_dir
    )
    redacted = {103: f"{generate_text(103)} Write to [EMAIL]."}
    expected = [
        clean | duplicates | contaminated | pii,
        clean | contaminated | pii,
        clean | pii,
        clean | redacted,
    ]
    assert [
        dict(result.select("doc_id", "text").collect()) for result in stage_outputs
    ] == expected

    block_rows = blocks.collect()
    assert {n for block in block_rows for n in block.doc_ids} <= expected[-1].keys()
    total_words = sum(len(text.split()) for text in expected[-1].values())
    assert (
        abs(sum(len(block.text.split()) for block in block_rows) - 1.5 * total_words)
        <= 2
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tmp_path):
    *stage_outputs, blocks = run_pipeline_stages(
        spark, odd_docs, samples.write_corpus(tmp_path)
    )
    assert [result.count() for result in stage_outputs] == [12, 11, 11, 11]
    assert blocks.count() > 0


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, samples.write_corpus(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path_factory, monkeypatch
):
    conditions = {
        "first": "doc_id > 1",
        "second": "assert_true(doc_id < 0, 'stopped') IS NULL",
    }
    started_stages = []

    def make_stage(name):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        return name, filter_docs

    def make_corpus(doc_ids):
        return samples.write_corpus(
            tmp_path_factory.mktemp("corpus"),
            [(n, generate_text(n), "web") for n in doc_ids],
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    corpus_dir = make_corpus([1, 2, 3])
    work_dir = str(tmp_path_factory.mktemp("work") / "stages [1]")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, work_dir)

    conditions["second"] = "doc_id != 3"
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir, work_dir).select("doc_id"), [(2,)]
    )
    assert started_stages == ["first", "second", "second"]
    assert_same_rows(
        corpus_pipeline.run(spark, make_corpus([3, 4]), work_dir).select("doc_id"),
        [(4,)],
    )
