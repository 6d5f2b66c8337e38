"""Document quality classifier: train a ``byte_network`` model on a bounded sample and score full texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillwatch.llm import byte_network
from tillwatch.llm.batches import slice_texts_by_bytes
from tillwatch.llm.expressions import text_or_empty
from tillwatch.llm.training_samples import SampleLimits, collect_sample, sample_by_label
from tillwatch.sources.files import read_json, write_json

_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights: a few thousand parameters, regardless of corpus size."""

    weights: byte_network.Weights

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON document."""
        write_json(
            spark,
            path,
            {name: values.tolist() for name, values in self.weights.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        return cls(
            {
                name: np.array(values, np.float32)
                for name, values in read_json(spark, path).items()
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 500,
    batch_size: int = 16,
    learning_rate: float = 0.02,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` (0 or 1 per ``doc_id``) on a text sample bounded by ``limits``.

    Other label values, null IDs and labels without a matching document are ignored. A text with both labels is used
    as an example of both classes. If there is no labeled text, the model always scores 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    # Apply the row limit before broadcasting. The broadcast join avoids shuffling the texts.
    sampled_labels = (
        sample_by_label(valid_labels.distinct(), limits)
        .orderBy(xxhash64("doc_id", "label"))
        .limit(limits.rows)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    sample = collect_sample(texts.join(broadcast(sampled_labels), "doc_id"), limits)
    targets = np.array(sample.labels, np.float64)
    return QualityModel(
        byte_network.fit(
            sample.texts,
            targets,
            sample.weights,
            steps,
            batch_size,
            learning_rate,
            limits.seed,
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of good quality) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, which is not truncated. Null text is scored as an empty string.
    """
    weights = model.weights

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = [
            byte_network.probabilities(weights, texts[batch])
            for batch in slice_texts_by_bytes(texts, _TEXT_BYTES_PER_BATCH)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    scored = docs.withColumn("score", predict_proba(text_or_empty().cast("binary")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
