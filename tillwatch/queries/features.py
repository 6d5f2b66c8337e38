"""Amount statistics, model features and column profiles."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.numbers import literal
from tillwatch.operators import profiles
from tillwatch.operators.cleaning import filter_valid_rows, time_sort_keys
from tillwatch.operators.features import (
    AmountStats,
    model_inputs,
    sketch_amounts,
    summarize_amounts,
    with_amount_features,
    with_features,
    with_time_gaps,
)
from tillwatch.operators.rolling import (
    filter_valid_amounts,
    with_adaptive_features,
    with_rolling_stats,
)
from tillwatch.schemas import (
    AMOUNT_FEATURES,
    EXPORT_COLUMNS,
    PAYLOAD_COLUMNS,
    TIME_FEATURES,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.files import require_stored_columns
from tillwatch.sources.tables import read_table, table_path


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that have both an amount and a label."""
    return filter_valid_rows(read_table(spark, data_dir, "raw_transactions"))


def amount_reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and 95th percentile of historical amounts."""
    summary = summarize_amounts(clean_history(spark, data_dir))
    stats = {"n": summary.amounts, **summary.stats._asdict()}
    return spark.sql(
        "SELECT "
        + ", ".join(f"{literal(value)} AS {name}" for name, value in stats.items())
    )


def amount_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical amount statistics in a single pass, with at most 0.1% quantile rank error."""
    return sketch_amounts(clean_history(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 34 model features for every clean transaction. Missing input columns are reported by name."""
    require_stored_columns(
        spark, table_path(data_dir, "raw_transactions"), EXPORT_COLUMNS
    )
    return model_inputs(
        with_features(clean_history(spark, data_dir), time_sort_keys("row_id")),
        "row_id",
        "is_fraud",
    )


def features_against_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for staged rows using historical amount statistics and per-batch time gaps."""
    history_summary, staged_with_gaps = run_concurrently(
        spark,
        lambda: summarize_amounts(clean_history(spark, data_dir)),
        lambda: with_time_gaps(
            read_table(spark, data_dir, "staging_batches"),
            ["staging_id"],
            ["batch_name"],
        ),
    )
    features = with_amount_features(staged_with_gaps, history_summary.stats)
    return features.select("staging_id", "batch_name", *AMOUNT_FEATURES, *TIME_FEATURES)


def rolling_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over the last 10,000 amounts for each transaction in the export."""
    return _rolling_history(spark, data_dir, rank_error=0.0)


def rolling_amount_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling amount statistics with an exact mean and at most 1% quantile rank error."""
    return _rolling_history(spark, data_dir, rank_error=0.01)


def serving_features_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features that the scorer derives from its rolling statistics for each served request."""
    served = filter_valid_amounts(
        read_table(spark, data_dir, "live_predictions").select("live_id", "amount")
    )
    features = with_adaptive_features(with_rolling_stats(served, "live_id"))
    return features.select(
        "live_id", "ref_mean", "ref_median", "ref_q95", *AMOUNT_FEATURES, *TIME_FEATURES
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts at each pipeline stage and the fraud class weight that would balance them."""
    return profiles.class_balance(
        {
            "raw": read_table(spark, data_dir, "raw_transactions"),
            "clean": clean_history(spark, data_dir),
            "staging": read_table(spark, data_dir, "staging_batches"),
            "labeled": read_table(spark, data_dir, "labeled_batches"),
            "live": read_table(spark, data_dir, "live_predictions"),
        }
    )


def column_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's payload in a single pass: exact moments, and quartiles with at most 0.1% rank error."""
    return profiles.sketch_columns(
        read_table(spark, data_dir, "raw_transactions"), PAYLOAD_COLUMNS
    )


def _rolling_history(
    spark: SparkSession, data_dir: str, rank_error: float
) -> DataFrame:
    amounts = filter_valid_amounts(
        read_table(spark, data_dir, "raw_transactions").select("row_id", "amount")
    )
    rolling_stats = with_rolling_stats(amounts, "row_id", rank_error=rank_error)
    return rolling_stats.select("row_id", "window_rows", *AmountStats._fields)
