"""Integration tests for the corpus pipeline stages."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillwatch.session import stored


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: generate_text(200, n) for n in range(40)}
    # This is a fake test credential.
    secret_text = f"{generate_text(40, 50)} token=madeup123 ends."
    long_text = generate_text(4000, 51)
    injected_texts = {
        50: secret_text,
        51: long_text,
        52: f"Home | News | Shop\n{long_text} Yes.",
        53: "spam " * 99,
        54: None,
        55: clean_texts[0],
    }
    rows = [
        (n, text, None, "small" if n >= 50 else "wide")
        for n, text in (clean_texts | injected_texts).items()
    ]
    results = [with_conflicting_columns(documents(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], "")))
    raw_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert dict(collect_sorted_rows(filtered_df, "doc_id", "text")) == clean_texts | {
        50: secret_text,
        51: long_text,
        52: f"{long_text} Yes.",
        55: clean_texts[0],
    }
    assert dict(
        collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ) == clean_texts | {50: secret_text, 51: long_text}
    redacted_text = secret_text.replace("token=madeup123", "[REDACTED]")
    assert dict(collect_sorted_rows(redacted_df, "doc_id", "text")) == clean_texts | {
        50: redacted_text,
        51: long_text,
    }
    assert (
        mixed_df.where("doc_id = 51").count() == 2
        and mixed_df.where("source = 'wide'").count() == 17
    )
    assert collect_sorted_rows(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")
    for result_df in (filtered_df, deduplicated_df, redacted_df, mixed_df):
        assert result_df.dtypes == raw_df.dtypes and preserves_conflicting_columns(
            result_df
        )
        assert result_df.where("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 4, 12, 12, 12])),
)
def test_each_stage_handles_edge_cases_and_duplicate_rows(spark, stage, rows):
    edge_case_rows = [(i or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    assert len(stage(spark, documents(spark, edge_case_rows * 2), "").collect()) == rows


def test_pipeline_runs_end_to_end_on_empty_and_populated_tables(
    spark, tiny_tables, tmp_path
):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    sequence_lengths = (
        corpus_pipeline.run(spark, tiny_tables)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 2000
