"""Tests for corpus pipeline stage chaining and resuming from checkpoints."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import get_file_mtimes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    collect_sorted,
    split_words,
)

# The password and the low-quality text are synthetic test data.
INJECTED_ROWS = [
    (100, make_text(1, 150) + " again", "en", "web"),
    (101, make_text(2, 150), "en", "books"),
    (102, make_text("junk", 150).replace(" ", "$$$ "), "en", "web"),
    (103, make_text("leak", 150) + " password: madeup123", "en", "books"),
]


def test_chains_stages_and_resumes_from_checkpoints(spark, tmp_path, monkeypatch):
    clean_rows = [
        (i, make_text(i, 150), "en", ["web", "books"][i % 2]) for i in range(40)
    ]
    docs_df = documents(
        spark, [*clean_rows, *INJECTED_ROWS, *EDGE_CASE_ROWS]
    ).withColumn("n_chars", length("text"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = f"{tmp_path}/work"
    stages = corpus_pipeline.STAGES

    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", stages[:2])
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), checkpoint_dir)
    mtimes_before_resume = get_file_mtimes(checkpoint_dir)
    pieces_df = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), checkpoint_dir
    )
    assert mtimes_before_resume.items() <= get_file_mtimes(checkpoint_dir).items()

    filtered_df, deduplicated_df, redacted_df, mixed_df = (
        spark.read.parquet(f"{checkpoint_dir}/{name}/*") for name, _ in stages[:4]
    )
    expected_ids = [*range(40), 103, 906, 908, None, -(2**63)]
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        (i,) for i in [*expected_ids, 100, 101, 908]
    )
    assert (
        collect_sorted(deduplicated_df, "doc_id")
        == collect_sorted(redacted_df, "doc_id")
        == sort_rows((i,) for i in expected_ids)
    )
    assert collect_sorted(redacted_df.exceptAll(deduplicated_df), "text") == [
        (make_text("leak", 150) + " password: [SECRET]",)
    ]
    words_before, words_after = (
        sum(len(split_words(t)) for (t,) in collect_sorted(df, "text"))
        for df in (redacted_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    for stage_df in (filtered_df, deduplicated_df, redacted_df, mixed_df):
        assert stage_df.dtypes == docs_df.dtypes
        assert stage_df.filter("n_chars <> length(text)").isEmpty()
    assert collect_sorted(pieces_df.filter("piece = 0"), "doc_id") == collect_sorted(
        mixed_df, "doc_id"
    )


@pytest.mark.parametrize(("stage", "rows"), [(0, 5), (1, 11), (2, 12)])
def test_filtering_stages_handle_edge_cases(spark, stage, rows):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert len(corpus_pipeline.STAGES[stage][1](spark, docs_df, "").collect()) == rows


def test_mixing_and_packing_stages_handle_edge_cases(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert all(
        split_words(row.text)
        for row in corpus_pipeline.mix_sources(spark, docs_df, "").collect()
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert collect_sorted(pieces_df.filter("piece = 0"), "doc_id") == collect_sorted(
        docs_df, "doc_id"
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
