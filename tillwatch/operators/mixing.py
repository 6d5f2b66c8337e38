"""Combine stored training data with newly labeled live traffic."""

import logging
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.numbers import DEFAULT_SEED, draw
from tillwatch.operators.cleaning import HAS_LABEL, nullify_non_finite, time_sort_keys
from tillwatch.operators.features import with_features
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.labels import label_live
from tillwatch.operators.ordering import with_rank
from tillwatch.operators.sampling import to_exact_fraction, sample_rows
from tillwatch.schemas import FEATURES
from tillwatch.session import run_concurrently, stored

log = logging.getLogger(__name__)

REFERENCE_RATIO = 0.75


def with_origin(df: DataFrame, origin: str, id_col: str) -> DataFrame:
    """Tag rows so that (origin, source_id) uniquely identifies them after a union."""
    return df.withColumnRenamed(id_col, "source_id").withColumn("origin", lit(origin))


def validate_reference_ratio(reference_ratio: float) -> None:
    """Raise ValueError unless the ratio is in (0, 1]. Zero is invalid because all reference rows are always included."""
    if not 0 < reference_ratio <= 1:
        raise ValueError(
            f"The reference ratio must lie in (0, 1], not {reference_ratio}"
        )


def live_quota(reference_count: int, live_count: int, reference_ratio: float) -> int:
    """Return how many live rows to sample so that the reference rows make up ``reference_ratio`` of the total."""
    validate_reference_ratio(reference_ratio)
    if reference_count == 0:
        return live_count
    return min(
        floor(reference_count / to_exact_fraction(reference_ratio)) - reference_count,
        live_count,
    )


def mix_training_set(
    reference_df: DataFrame,
    live_df: DataFrame,
    lookup_df: DataFrame,
    reference_ratio: float = REFERENCE_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a randomly ordered training set from all labeled reference rows and a sample of labeled live rows.

    The result has the columns of both inputs, the engineered features and a row number in mixed_id. Amount
    statistics and time gaps are computed on the combined data. Live rows are labeled from ``lookup_df`` and
    sampled by id; full rows are fetched only for the sampled ids.
    """
    reference_df = reference_df.filter(HAS_LABEL)
    labels_df = stored(
        label_live(live_df, lookup_df).filter(HAS_LABEL).select("live_id", "is_fraud")
    )
    reference_count, live_count = run_concurrently(
        live_df.sparkSession, reference_df.count, labels_df.count
    )
    sample_size = live_quota(reference_count, live_count, reference_ratio)
    sampled_df = stored(
        live_df.join(
            sample_rows(labels_df, "live_id", sample_size, seed, live_count), "live_id"
        )
    )
    mixed_df = union_by_name(
        [
            with_origin(reference_df, "reference", "labeled_id"),
            with_origin(sampled_df, "live", "live_id"),
        ]
    )
    mixed_df = mixed_df.withColumn("is_fraud", col("is_fraud").cast("double"))
    features_df = nullify_non_finite(
        with_features(mixed_df, time_sort_keys("origin", "source_id"))
    )
    missing_features = sorted(
        set(FEATURES) - set(features_df.columns), key=FEATURES.index
    )
    if missing_features:
        log.warning(
            "The mixed training set lacks model features: %s",
            ", ".join(missing_features),
        )
    random_sort_key = f"xxhash64(origin, {draw('source_id', seed, 'shuffle')})"
    return with_rank(
        features_df,
        [random_sort_key, "origin"],
        "mixed_id",
        rows=reference_count + sample_size,
        keys_from=mixed_df,
    )
