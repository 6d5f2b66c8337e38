"""Language identification by logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labeled documents. The weights are then fitted with ``ftrl`` on a
bounded sample, with 20% held out to calibrate the probabilities by temperature scaling.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from tillwatch.llm import ftrl
from tillwatch.llm.expressions import valid_utf8_text
from tillwatch.llm.training_samples import (
    TrainingSample,
    SampleLimits,
    collect_sample,
    sample_by_label,
)
from tillwatch.sources.files import read_json, write_json

UNDETERMINED = "und"
LETTER = r"\p{L}"
LONGEST_NGRAM = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# The intercept is modeled as an extra feature with this constant value.
_INTERCEPT = 0.1
_CHARS_AT_ONCE = 1 << 20
_EXCERPT_CHARS = (8, 200)
_ARRAY_TYPES = {"idf": np.float32, "weight_rows": np.int32, "weights": np.float32}


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's lowercased character n-grams and the count for each bucket."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if len(code_points) <= _CHARS_AT_ONCE:
        return np.unique(_hash_ngrams(code_points), return_counts=True)
    starts = range(0, len(code_points), _CHARS_AT_ONCE)
    chunks = (
        code_points[start : start + _CHARS_AT_ONCE + LONGEST_NGRAM - 1]
        for start in starts
    )
    counts = sum(
        np.bincount(_hash_ngrams(chunk), minlength=BUCKETS) for chunk in chunks
    )
    return np.flatnonzero(counts), counts[counts > 0]


def compute_tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indexes and L2-normalized ``(1 + ln count) * idf`` values, with the intercept appended."""
    buckets, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return np.append(buckets, BUCKETS), np.append(
        values / np.sqrt(values @ values), np.float32(_INTERCEPT)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a column per language and a row per feature retained by the L1 penalty.

    ``weight_rows`` maps each feature to its row. Pruned features share row 0, which is all zeros.
    """

    languages: list[str]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the temperature-scaled logit for each language."""
        indices, values = compute_tf_idf(text, self.idf)
        return (values @ self.weights.take(self.weight_rows[indices], axis=0)).astype(
            np.float64
        ) / self.temperature

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON document."""
        write_json(
            spark,
            path,
            vars(self) | {name: getattr(self, name).tolist() for name in _ARRAY_TYPES},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        state = read_json(spark, path)
        return cls(
            **state
            | {
                name: np.array(state[name], dtype)
                for name, dtype in _ARRAY_TYPES.items()
            }
        )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute ``1 + ln((1 + document count) / (1 + document frequency))`` per bucket, pre-aggregating in each task."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            doc_counts[BUCKETS] += len(batch)
            for text in batch["text"]:
                np.add.at(doc_counts, count_ngrams(text.as_py())[0], 1)
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "bucket long, documents long"
    )
    buckets, counts = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    doc_counts = np.zeros(BUCKETS + 1)
    doc_counts[buckets.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + doc_counts[BUCKETS]) / (1 + doc_counts[:BUCKETS]))).astype(
        np.float32
    )


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: ftrl.FtrlSettings = ftrl.FtrlSettings(),
    epochs: int = 2,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    If no rows remain, the model has no languages and classifies every text as undetermined.
    """
    labeled = docs.select(
        "doc_id", valid_utf8_text(), col("lang").alias("label")
    ).filter("label IS NOT NULL")
    has_letter = col("text").rlike(LETTER)
    idf = compute_idf(labeled.filter(has_letter))
    sample = collect_sample(sample_by_label(labeled, limits).filter(has_letter), limits)
    languages = sorted(set(sample.labels))
    train_set, holdout_set = _split_holdout(sample, languages)
    rng = np.random.default_rng(limits.seed)
    examples = (
        (*compute_tf_idf(text, idf), label)
        for _ in range(epochs)
        for text, label in _augment_with_excerpts(train_set, rng)
    )
    weights = ftrl.fit(examples, BUCKETS + 1, len(languages), settings)
    is_nonzero = weights.any(axis=1)
    model = LanguageModel(
        languages,
        idf,
        is_nonzero * is_nonzero.cumsum(dtype=np.int32),
        np.insert(weights[is_nonzero], 0, 0, axis=0),
    )
    calibration_set = list(_augment_with_excerpts(holdout_set, rng))
    logits = np.array([model.logits(text) for text, _ in calibration_set])
    labels = np.array([label for _, label in calibration_set])
    return replace(model, temperature=ftrl.fit_temperature(logits, labels))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its probability.

    Ties go to the first language in code point order. Null texts and texts without letters get ``und`` with score 0.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("struct<language: string, probability: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        logits = np.array([model.logits(text.as_py()) for text in texts]).reshape(
            -1, len(model.languages)
        )
        columns = [
            pa.array(model.languages).take(logits.argmax(axis=1)),
            ftrl.softmax(logits).max(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "probability"])

    prediction = predict_language(valid_utf8_text())
    has_letter = col("text").rlike(LETTER)
    return docs.withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["probability"]).otherwise(0.0),
        }
    )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash n-grams starting in the first ``_CHARS_AT_ONCE`` code points. Each hash extends the (n-1)-gram's hash."""
    hashes = np.ones(len(code_points) + 1, np.uint32)
    hashes_by_length = []
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes_by_length.append(hashes[:_CHARS_AT_ONCE])
    return np.concatenate(hashes_by_length) >> (32 - BUCKET_BITS)


def _split_holdout(
    sample: TrainingSample, languages: Sequence[str]
) -> tuple[list, list]:
    """Split (text, language index) pairs, holding out every fifth per language so each language has training data."""
    splits = ([], [])
    counts = dict.fromkeys(languages, 0)
    for text, language in zip(sample.texts.to_pylist(), sample.labels):
        counts[language] += 1
        splits[counts[language] % 5 == 0].append((text, languages.index(language)))
    return splits


def _augment_with_excerpts(
    examples: Sequence[tuple[str, int]], rng: np.random.Generator
) -> Iterator[tuple[str, int]]:
    """Yield each text, then a short excerpt, as long texts alone are too easy to classify to train rare n-grams."""
    for text, label in examples:
        yield text, label
        excerpt_length = int(np.exp(rng.uniform(*np.log(_EXCERPT_CHARS))))
        if len(text) > excerpt_length:
            start = rng.integers(len(text) - excerpt_length)
            yield text[start : start + excerpt_length], label
