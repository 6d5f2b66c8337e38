"""Deterministic sampling, shuffling and splitting with exact sizes.

Each row gets a pseudorandom key derived from its unique id and the seed. A sample of k rows consists of the k
smallest keys, so it only requires finding the k-th smallest and filtering. The rows are never shuffled or sorted.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.classification import class_counts
from tillwatch.functions.numbers import DEFAULT_SEED, draw, literal
from tillwatch.operators.cleaning import (
    filter_binary_labeled,
    nullify_non_finite,
    time_sort_keys,
)
from tillwatch.operators.ordering import with_rank
from tillwatch.operators.quantiles import values_at_ranks
from tillwatch.session import run_concurrently

HOLDOUT_FRACTION = 0.2


def to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio in [0, 1] to a Fraction via its decimal representation, so computed sizes are exact."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {ratio}")
    return Fraction(str(ratio))


def sample_size_for_ratio(count: int, ratio: float) -> int:
    """Return ``count * ratio`` rounded to the nearest whole row."""
    return floor(count * to_exact_fraction(ratio) + Fraction(1, 2))


def sample_rows(
    df: DataFrame,
    row_id: str,
    size: int,
    seed: int = DEFAULT_SEED,
    rows: int | None = None,
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or all if there are fewer. Pass ``rows`` to skip counting ``df``."""
    rows = df.count() if rows is None else rows
    (in_sample,) = _exact_sample_conditions(
        df, draw(row_id, seed, "sample"), rows, [size]
    )
    return df.filter(in_sample)


def sample_fraction(
    df: DataFrame, row_id: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded to the nearest whole row."""
    row_count = df.count()
    return sample_rows(
        df, row_id, sample_size_for_ratio(row_count, fraction), seed, row_count
    )


def shuffle_rows(df: DataFrame, row_id: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add shuffle_rank, each row's 1-based position in a random permutation."""
    return with_rank(df, [draw(row_id, seed, "shuffle")], "shuffle_rank")


def stratified_split(
    df: DataFrame,
    row_id: str,
    test_fraction: float = HOLDOUT_FRACTION,
    validation_fraction: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep rows labeled 0 or 1 and add split_name: 'test', 'validation' or 'train'.

    Within each class, ``test_fraction`` of the rows go to test and ``validation_fraction`` of the rest to validation.
    """
    labeled = filter_binary_labeled(df)

    def build_split_expr(label: int, row_count: int) -> str:
        test_size = sample_size_for_ratio(row_count, test_fraction)
        sizes = [
            test_size,
            test_size
            + sample_size_for_ratio(row_count - test_size, validation_fraction),
        ]
        class_df = labeled.filter(f"is_fraud = {label}")
        in_test, in_holdout = _exact_sample_conditions(
            class_df, draw(row_id, seed, "split"), row_count, sizes
        )
        return f"CASE WHEN {in_test} THEN 'test' WHEN {in_holdout} THEN 'validation' ELSE 'train' END"

    class_sizes = labeled.selectExpr(*class_counts()).first()
    normal_split, fraud_split = run_concurrently(
        df.sparkSession,
        *[partial(build_split_expr, *args) for args in enumerate(class_sizes)],
    )
    return labeled.withColumn(
        "split_name", expr(f"IF(is_fraud = 1, {fraud_split}, {normal_split})")
    )


def time_split(df: DataFrame, row_id: str, train_ratio: float = 0.8) -> DataFrame:
    """Add row_rank in time order, and side: 'train' for the first ``train_ratio`` of the rows, then 'stream'."""
    row_count = df.count()
    last_train_rank = floor(row_count * to_exact_fraction(train_ratio))
    ranked = with_rank(
        nullify_non_finite(df, "time_s"),
        time_sort_keys(row_id),
        "row_rank",
        rows=row_count,
    )
    return ranked.withColumn(
        "side", expr(f"IF(row_rank <= {last_train_rank}, 'train', 'stream')")
    )


def _exact_sample_conditions(
    df: DataFrame, random_key: str, rows: int, sizes: Sequence[int]
) -> list[str]:
    """Return one SQL predicate per size that matches exactly that many rows. ``rows`` is the total row count."""
    cutoffs = values_at_ranks(
        df, random_key, rows, sorted({size - 1 for size in sizes if 0 < size < rows})
    )
    return [
        (
            f"{random_key} <= {literal(cutoffs[size - 1])}"
            if 0 < size < rows
            else str(size > 0)
        )
        for size in sizes
    ]
