"""Tests for license scanning: exact matches against a sliding-window reference, and fuzzy matches of edited notices."""

import random
import re

import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillwatch.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.queries import license_scan


def split_license_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_expected_spans(text: str | None, templates=BASE_TEMPLATES) -> list[tuple]:
    words = split_license_words(text)
    phrases = [split_license_words(template.text) for template in templates]
    return [
        (
            start,
            start + len(phrase),
            template_index,
            templates[template_index].label,
            1.0,
        )
        for start in range(len(words))
        for template_index, phrase in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(6)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "All rights",
        "reserved",
        "general_public",
        "License",
        "licenseé",
        "É",
        "é",
        "\n",
    ]
    fuzzed_texts = [
        rng.choice(" -.").join(rng.choices(fragments, k=size)) for size in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        f"{generate_text(80_000, 1)} cc by",
        "cc " * 9,
    ]
    custom_templates = (
        LicenseTemplate("one", "É"),
        LicenseTemplate("overlapping", "cc cc cc cc"),
        LicenseTemplate("long", "by cc by cc by"),
    )
    templates = (*BASE_TEMPLATES, *custom_templates)
    rows = [
        *enumerate(texts),
        (500, "cc by"),
        (500, "cc by"),
        (500, "x y"),
        (None, "cc by"),
    ]
    actual = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), templates
    ).collect()
    expected = [
        (doc_id, len(split_license_words(text)), find_expected_spans(text, templates))
        for doc_id, text in rows
    ]
    assert sorted(
        ((row[0], row[1], list(map(tuple, row[2]))) for row in actual), key=repr
    ) == sorted(expected, key=repr)


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    words = split_license_words(
        next(template.text for template in NOTICE_TEMPLATES if template.label == "mit")
    )
    n_words = len(words)
    edited = [
        *words[:10],
        "two",
        "more",
        *words[10:25],
        *words[26:40],
        "changed",
        *words[41:],
    ]
    texts = [
        ["intro", *words],
        edited,
        [*words, *words],
        words[: n_words // 2],
        words[n_words // 2 :] + words[: n_words // 2],
    ]
    actual = collect_sorted_rows(
        scan_licenses(
            documents(spark, enumerate(map(" ".join, texts))), NOTICE_TEMPLATES
        )
    )
    assert [
        [(span.first_word, span.end_word, span.similarity) for span in spans]
        for _, _, spans in actual
    ] == [
        [(1, n_words + 1, 1.0)],
        [(0, n_words + 1, (n_words - 2) / (n_words + 1))],
        [(0, n_words, 1.0), (n_words, 2 * n_words, 1.0)],
        [],
        [],
    ]


def test_empty_tables_and_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert collect_sorted_rows(scan_licenses(documents(spark, [(1, "cc by")]), [])) == [
        (1, 2, [])
    ]
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "--")])


def test_query_uses_single_scan_and_reports_base_phrases(spark, small_tables):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        starts = [span[0] for span in find_expected_spans(text)]
        labels = {span[3] for span in find_expected_spans(text)}
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            doc_id,
            len(split_license_words(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )

    scan_df = license_scan(spark, small_tables)
    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    assert get_physical_plan(scan_df).count("FileScan") == 1
    actual = collect_sorted_rows(scan_df)
    assert [row[:6] for row in actual] == sorted(
        map(build_expected_row, docs.doc_id, docs.text)
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row[6] for row in actual
    }
    assert all(row[7] == bool(row[6]) for row in actual)
