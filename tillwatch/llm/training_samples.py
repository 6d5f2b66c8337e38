"""Size-limited samples of labeled texts for training the classifiers.

Sampling is hash-based, so the same table yields the same sample regardless of partitioning.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from tillwatch.session import stored

MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``rows`` full texts totaling ``text_bytes``. Texts over 1/16 of that size are excluded."""

    rows: int = 4000
    text_bytes: int = 32 << 20
    seed: int = 42


@dataclass(frozen=True)
class TrainingSample:
    """Distinct labeled texts in random order. Each weight is the number of same-label rows the text represents."""

    texts: pa.Array
    labels: list
    weights: np.ndarray


def sample_by_label(rows: DataFrame, limits: SampleLimits) -> DataFrame:
    """Draw a stratified sample with an equal quota per non-null ``label``, so rare labels are represented.

    Sampled rows get a ``weight`` column. Sampling reads only ``doc_id`` and ``label``.
    """
    counts = (
        rows.filter("label IS NOT NULL").groupBy("label").count().take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    labels = lit([label for label, _ in counts]).cast(
        f"array<{rows.schema['label'].dataType.simpleString()}>"
    )
    weights = lit(
        [max(1.0, count * len(counts) / limits.rows) for _, count in counts]
    ).cast("array<double>")
    weighted = rows.withColumn(
        "weight", try_element_at(map_from_arrays(labels, weights), col("label"))
    )
    uniform = shiftrightunsigned(xxhash64("doc_id", lit(limits.seed)), 11) / 2**53
    return weighted.filter(uniform * col("weight") < 1)


def collect_sample(sampled: DataFrame, limits: SampleLimits) -> TrainingSample:
    """Collect as many distinct (``text``, ``label``, ``weight``) rows to the driver as ``limits`` allows."""
    size = octet_length("text")
    eligible = (
        sampled.select("text", "label", "weight")
        .filter(size <= limits.text_bytes // 16)
        .distinct()
    )
    rows = stored(
        eligible.withColumns(
            {"place": xxhash64("text", "label", lit(limits.seed)), "size": size}
        )
    )
    sizes = rows.select("place", "size").orderBy("place").take(limits.rows)
    running_totals = accumulate(size for _, size in sizes)
    cutoff = max(
        (
            key
            for (key, _), total in zip(sizes, running_totals)
            if total <= limits.text_bytes
        ),
        default=None,
    )
    table = rows.filter(col("place") <= cutoff).toArrow().sort_by("place")
    return TrainingSample(
        table["text"].combine_chunks(),
        table["label"].to_pylist(),
        table["weight"].to_numpy(),
    )
