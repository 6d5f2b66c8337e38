"""Tests for the quality and language classifiers: numerical correctness, sampling and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm import byte_network, ftrl, language_id, queries
from tillwatch.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tillwatch.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillwatch.llm.training_samples import SampleLimits, collect_sample, sample_by_label

LABELS_SCHEMA = "doc_id bigint, quality int"
SYLLABLES = {"xa": "ba ke lo mi nu", "xb": "ör sch üt ei ng", "xc": "да не по ст ов"}


def assign_folds(doc_ids: pd.Series, n_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


def test_samples_are_bounded_balanced_and_deterministic(spark):
    label_expr = "IF(id < 40, 'rare', 'usual') AS label"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(string(id), 5) AS text", label_expr
    )
    limits = SampleLimits(rows=200)
    sample = collect_sample(sample_by_label(docs, limits), limits)
    assert (
        Counter(sample.labels)["rare"] == 40
        and 70 < Counter(sample.labels)["usual"] < 130
    )
    assert set(sample.weights) == {1, 29.6}
    assert (
        collect_sample(sample_by_label(docs.repartition(5), limits), limits).texts
        == sample.texts
    )
    assert (
        collect_sample(sample_by_label(docs, limits), SampleLimits(rows=9)).texts
        == sample.texts[:9]
    )
    byte_limited_sample = collect_sample(
        sample_by_label(docs, limits), SampleLimits(text_bytes=500)
    )
    assert 480 < len("".join(byte_limited_sample.texts.to_pylist())) <= 500


@pytest.mark.parametrize("size", [0, 3, 259, 260, 507, 508, 9000])
def test_chunks_cover_all_byte_windows(size):
    text = np.random.default_rng(size).bytes(size)
    width = byte_network.FILTER_BYTES
    chunks = np.hstack(
        list(byte_network.Chunks(pa.array([b"before", text])[1:]))
    ).T.tolist()
    windows = {
        tuple(chunk[i : i + width])
        for chunk in chunks
        for i in range(byte_network.CHUNK_WINDOWS)
    }
    unpadded_windows = {
        window for window in windows if byte_network.PADDING_ID not in window
    }
    assert unpadded_windows == {
        tuple(text[i : i + width]) for i in range(size - width + 1)
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    initial_weights = byte_network.init_weights(1)
    weights = {
        name: values + rng.normal(size=values.shape) / 9
        for name, values in initial_weights.items()
    }
    texts = pa.array(["", "short", generate_text(150, 1)])
    labels = np.array([1.0, 0, 1])
    sample_weights = np.array([0.5, 1, 2])

    def compute_loss(overrides: dict) -> float:
        probability = byte_network.probabilities(weights | overrides, texts)
        return -(
            sample_weights * np.log(np.where(labels, probability, 1 - probability))
        ).sum()

    for name, gradient in byte_network.compute_gradients(
        weights, texts, labels, sample_weights
    ).items():
        step = rng.normal(size=gradient.shape) * 1e-7
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_quality_scoring_uses_full_text_and_handles_edge_cases(spark, tmp_path):
    make_good = lambda seed: generate_text(90, seed)
    make_junk = lambda seed: generate_text(90, seed).replace(" ", "$$$ ")
    docs = documents(
        spark,
        [(n, (make_junk, make_good)[n % 2](n)) for n in range(80)]
        + [(80, None), (1, make_good(1))],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(90)] + [(1, 1), (2, None), (3, 7), (None, 0)],
    )
    model = fit_quality_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels), steps=80
    )
    model.save(spark, f"{tmp_path}/model")
    texts = [
        make_good(500),
        make_junk(500),
        make_good(500) * 2 + make_junk(500) * 3000,
        *EDGE_CASE_TEXTS,
    ]
    held_out_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    scored_df = score_quality(
        held_out_df, QualityModel.load(spark, f"{tmp_path}/model")
    )
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    assert (
        predicted[:3] == (1, 0, 0)
        and scores[3] == scores[4]
        and all(0 <= score <= 1 for score in scores)
    )
    assert preserves_conflicting_columns(scored_df)


def test_classifiers_handle_empty_and_single_row_input(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "word", "xa")])
    untrained_model = fit_quality_model(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_quality(single_row_df, untrained_model), "score", "predicted"
    ) == [(0.5, 0)]
    assert collect_sorted_rows(
        identify_languages(single_row_df, fit_language_model(empty_df)),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    single_class_model = fit_language_model(single_row_df)
    assert collect_sorted_rows(
        identify_languages(single_row_df, single_class_model), "lang_pred", "score"
    ) == [("xa", 1)]
    assert (
        score_quality(empty_df, untrained_model).count()
        == identify_languages(empty_df, single_class_model).count()
        == 0
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = "Abab 😀é " * 9
    padded = f" {text.lower()} "
    expected = Counter(
        padded[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(padded) - size + 1)
    )
    unchunked = language_id.count_ngrams(text)
    assert sorted(unchunked[1]) == sorted(expected.values())
    for chunk_size in (7, len(padded) - 1, len(padded) - 2):
        monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", chunk_size)
        np.testing.assert_array_equal(language_id.count_ngrams(text), unchunked)


def test_ftrl_first_update_matches_expected_and_zeroes_weak_features():
    example = (np.array([0, 2]), np.array([1, 0.1], np.float32), 0)
    weights = ftrl.fit(
        [example], 3, 2, ftrl.FtrlSettings(alpha=0.5, beta=1, l1=0.1, l2=1)
    )
    np.testing.assert_allclose(weights, [[0.1, -0.1], [0, 0], [0, 0]], rtol=1e-6)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(10)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert ftrl.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_language_id_handles_short_long_and_edge_case_texts(spark, tmp_path):
    rows = [
        (n, generate_text(60, n, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_case_rows = [
        rows[0],
        (90, "unlabeled", None),
        (91, None, "xd"),
        (92, "123", "xd"),
        (None, "bake", "xa"),
    ]
    docs = documents(spark, [*rows, *edge_case_rows])
    fit_language_model(with_conflicting_columns(docs)).save(spark, f"{tmp_path}/model")
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    mostly_xc_text = generate_text(50, 1, SYLLABLES["xa"]) + generate_text(
        200_000, 1, SYLLABLES["xc"]
    )
    texts = ["LOMI", "schüt", mostly_xc_text, None, "", "12 ?! 😀", EDGE_CASE_TEXTS[4]]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    _, languages, scores = zip(
        *collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert languages[:6] == ("xa", "xb", "xc", "und", "und", "und")
    assert languages[6] in model.languages == list(SYLLABLES)
    assert scores[2] > 0.9 > scores[6] > scores[
        3
    ] == 0 and preserves_conflicting_columns(predictions_df)


def test_queries_meet_held_out_accuracy_without_label_leakage(
    spark, small_tables, tmp_path
):
    docs, labels = (
        pd.read_parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    mislabeled_docs = docs.assign(
        lang=docs.lang.mask(assign_folds(docs.doc_id, 5) == 0, "zz"), source="s"
    )
    mislabeled_docs.to_parquet(tmp_path / "documents.parquet")
    labels.assign(
        quality=labels.quality.mask(assign_folds(labels.doc_id, 4) == 2, 0)
    ).to_parquet(tmp_path / "labels.parquet")
    results = []
    for query in (queries.quality_scores, queries.document_languages):
        results.append(query(spark, small_tables).toPandas())
        pd.testing.assert_frame_equal(
            results[-1], query(spark, str(tmp_path)).toPandas()
        )
    quality = results[0].merge(labels)
    language = results[1].merge(docs)
    assert quality.held_out.equals(assign_folds(quality.doc_id, 4) == 2)
    assert language.held_out.equals(assign_folds(language.doc_id, 5) == 0)
    assert (quality.predicted == quality.quality)[quality.held_out].mean() >= 0.95
    assert (language.lang_pred == language.lang)[language.held_out].mean() >= 0.97
