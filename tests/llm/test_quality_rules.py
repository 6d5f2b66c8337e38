"""Tests for quality rules: line rules against hand-labeled cases, and metrics against a Python reference."""

import random
from collections import Counter

import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm.quality_rules import (
    QualityRules,
    clean_documents,
    first_failed_rule,
    evaluate_documents,
)
from tillwatch.llm.queries import quality_rule_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#é\t", "\n", "😀 "], k=size))
        for size in range(0, 240, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "x " * 5,
        "x " * 6,
        generate_text(60_000, 1) + generate_text(9_000, 1),
        "y" * 300_000,
    ]
    evaluated_df = evaluate_documents(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(evaluated_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_reports_first_failed_rule_per_line(spark):
    expected = {
        "": None,
        " \t": None,
        "A whole sentence.": None,
        "It ends here. and trails off": None,
        "これは文です。": None,
        "All rights reserved.": None,
        "Home | News | Contact.": "navigation",
        "Start > Privacy policy": "navigation",
        "This site USES COOKIES.": "boilerplate",
        "The court read the privacy policy. " * 8: None,
        "buy cheap watches online now": "punctuation",
        "WIN!! NOW!! FREE!!": "punctuation",
        "price### deal$$$ now.": "punctuation",
    }
    lines_df = make_df(spark, "line string", [(line,) for line in expected])
    assert (
        dict(lines_df.select("line", first_failed_rule(lines_df.line)).collect())
        == expected
    )


def test_removes_failed_lines_then_drops_documents_over_loss_threshold(spark):
    body = generate_text(80, 2)
    nav_line = "Home | News | Contact"
    unterminated_text = generate_text(90, 3).replace(".", "")
    rows = [
        (1, body),
        (2, f"{nav_line}\n{body}\n\nno stop"),
        (3, f"{body}\n{unterminated_text}"),
        (4, "Too short."),
    ]
    docs = documents(spark, [*rows, (5, None), (None, body), (1, body)])
    assert collect_sorted_rows(clean_documents(docs), "doc_id", "text") == [
        (1, body),
        (1, body),
        (2, f"{body}\n"),
        (None, body),
    ]
    metrics = evaluate_documents(docs).where("doc_id = 2").first()
    assert (
        metrics.n_navigation_lines,
        metrics.n_boilerplate_lines,
        metrics.n_punctuation_lines,
    ) == (1, 0, 1)
    assert metrics.lost_share == pytest.approx((len(nav_line) + 9) / len(rows[1][1]))
    lenient_rules = QualityRules(
        boilerplate_phrases=(), min_words=2, max_lost_share=0.9
    )
    assert {3, 4} <= {
        row.doc_id for row in clean_documents(docs, lenient_rules).collect()
    }


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_text(30, 4))])
    ).selectExpr("*", "'mine' AS kept")
    assert (
        preserves_conflicting_columns(evaluate_documents(docs))
        and evaluate_documents(docs).first().kept is True
    )
    assert clean_documents(docs).collect() == docs.collect()
    assert clean_documents(documents(spark, [])).count() == 0


def test_query_keeps_high_quality_documents_without_udfs_or_shuffles(
    spark, small_tables
):
    verdicts_df = quality_rule_verdicts(spark, small_tables)
    assert not any(
        operator in get_physical_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    labeled_df = verdicts_df.toPandas().merge(
        pd.read_parquet(f"{small_tables}/labels.parquet")
    )
    assert (
        labeled_df[(labeled_df.quality == 1) & ~labeled_df.base_failed].kept.mean()
        > 0.99
    )
    assert labeled_df[labeled_df.quality == 0].kept.mean() < 0.05
