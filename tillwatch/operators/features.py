"""Feature engineering: four amount features and two based on the time since the previous transaction.

Non-finite times and amounts are treated as missing.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log1p

from tillwatch.functions.numbers import finite, literal
from tillwatch.operators.cleaning import nullify_non_finite, time_sort_keys
from tillwatch.operators.frames import unpivot_columns
from tillwatch.operators.ordering import with_previous
from tillwatch.operators.quantiles import exact_quantiles, sketched_profile
from tillwatch.schemas import (
    AMOUNT_FEATURES,
    COMPONENTS,
    FEATURES,
    TIME_FEATURES,
    require_columns,
)

AMOUNT_LEVELS = {"median_amt": 0.5, "threshold_95": 0.95}
MAX_GAP_SECONDS = 86_400


class AmountStats(NamedTuple):
    """Reference mean, median and 95th percentile for the amount features. Fields are None if there is no data."""

    mean_amt: float | None
    median_amt: float | None
    threshold_95: float | None


class AmountSummary(NamedTuple):
    """A table's row count, non-null amount count and amount statistics."""

    rows: int
    amounts: int
    stats: AmountStats


def summarize_amounts(df: DataFrame) -> AmountSummary:
    """Count the rows and compute exact amount statistics."""
    require_columns(df, ["amount"])
    df = nullify_non_finite(df.select("amount"))
    row_count, amount_count, mean = df.selectExpr(
        "count(*)", "count(amount)", "avg(amount)"
    ).first()
    quantiles = exact_quantiles(
        df, "amount", amount_count, list(AMOUNT_LEVELS.values())
    )
    return AmountSummary(row_count, amount_count, AmountStats(mean, *quantiles))


def sketch_amounts(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute amount statistics in a single pass: exact count and mean, approximate quantiles within ``rank_error``."""
    profile_df = sketched_profile(
        unpivot_columns(df, ["amount"]), "column_no", AMOUNT_LEVELS, rank_error
    )
    quantile_exprs = [f"max({name}) AS {name}" for name in AMOUNT_LEVELS]
    return profile_df.selectExpr(
        "coalesce(max(n), 0) AS n", "max(mean_value) AS mean_amt", *quantile_exprs
    )


def with_amount_features(
    df: DataFrame, stats: AmountStats | Sequence[str]
) -> DataFrame:
    """Add the four amount features. ``stats`` is either the statistics or the names of three columns holding them."""
    require_columns(df, ["amount"])
    mean, median, p95 = map(literal, stats) if isinstance(stats, AmountStats) else stats
    feature_exprs = {
        "log_amount": "log1p(amount)",
        "amt_to_mean_ratio": finite(f"try_divide(amount, {mean})"),
        "amt_to_median_ratio": finite(f"try_divide(amount, {median})"),
        "is_high_amount": f"IF(amount > {p95}, 1, 0)",
    }
    return nullify_non_finite(df, "amount").withColumns(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}
    )


def with_time_gaps(
    df: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
    rows: int | None = None,
    rank: str | None = None,
) -> DataFrame:
    """Add the seconds since the group's previous row by ``order_by``, clamped between 0 and one day, and their log1p.

    The gap is 0 for a group's first row or if either time is missing. See ``with_previous`` for ``rows`` and ``rank``.
    """
    require_columns(df, ["time_s"])
    lagged_df = with_previous(
        nullify_non_finite(df, "time_s"),
        "time_s",
        order_by,
        "_previous_time",
        group_cols,
        rows,
        rank,
    )
    return with_gaps_to(lagged_df, "_previous_time").drop("_previous_time")


def with_gaps_to(df: DataFrame, previous_time_col: str) -> DataFrame:
    """Add the two time features, reading the previous row's time from ``previous_time_col``."""
    gap = F.expr(
        f"least(greatest(coalesce(time_s - {previous_time_col}, 0D), 0D), {MAX_GAP_SECONDS}D)"
    )
    return df.withColumns({"time_diff": gap, "time_diff_log": log1p(gap)})


def with_zero_time_gaps(df: DataFrame) -> DataFrame:
    """Set the time features to 0 for transactions that are scored individually and have no previous row."""
    return df.withColumns(dict.fromkeys(TIME_FEATURES, lit(0.0)))


def with_features(
    df: DataFrame, order_by: Sequence[str], stats: AmountStats | None = None
) -> DataFrame:
    """Add all six engineered features. If ``stats`` is omitted, amount statistics are computed from ``df``."""
    require_columns(df, ["time_s", "amount"])
    row_count = None
    if stats is None:
        row_count, _, stats = summarize_amounts(df)
    return with_amount_features(with_time_gaps(df, order_by, rows=row_count), stats)


def with_features_where(df: DataFrame, condition: str, id_col: str) -> DataFrame:
    """Return the rows matching a selective ``condition``, with features computed over all of ``df`` in time order.

    For non-matching rows, only the id, time and amount are shuffled.
    """
    features_df = with_features(
        df.selectExpr(id_col, "time_s", "amount", f"{condition} AS _wanted"),
        time_sort_keys(id_col),
    )
    return (
        df.filter(condition)
        .drop("time_s", "amount")
        .join(features_df.filter("_wanted").drop("_wanted"), id_col)
    )


def source_columns(features: Sequence[str]) -> list[str]:
    """Return the distinct source columns needed to read or derive ``features``."""
    source_by_feature = dict.fromkeys(AMOUNT_FEATURES, "amount") | dict.fromkeys(
        TIME_FEATURES, "time_s"
    )
    return list(dict.fromkeys(source_by_feature.get(name, name) for name in features))


def model_inputs(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the 34 features in model order. Missing columns are reported by name."""
    require_columns(df, [*passthrough_cols, *FEATURES])
    return nullify_non_finite(df.selectExpr(*passthrough_cols, *FEATURES), *COMPONENTS)
