"""Queries for random splits, sampling, shuffling, nearest neighbors and oversampling."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sampling
from tillwatch.operators.cleaning import (
    filter_binary_labeled,
    nullify_non_finite,
    time_sort_keys,
)
from tillwatch.operators.features import with_features, with_features_where
from tillwatch.operators.neighbors import approximate_neighbors, exact_neighbors
from tillwatch.operators.oversampling import (
    MinorityClass,
    to_feature_vectors,
    find_minority_class,
    generate_smote_samples,
)
from tillwatch.queries.features import clean_history
from tillwatch.queries.versions import resolve_version_pointer, read_version_rows
from tillwatch.session import work_folder
from tillwatch.sources.tables import read_table
from tillwatch.sources.versions import version_name

SPOT_CHECK_ROWS = 1000


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split clean transactions 64/16/20 into train, validation and test sets, stratified by class."""
    split_df = sampling.stratified_split(clean_history(spark, data_dir), "row_id")
    return split_df.select("row_id", "is_fraud", "split_name")


def sample_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of exactly 1,000 clean transactions for spot checks."""
    sample_df = sampling.sample_rows(
        clean_history(spark, data_dir), "row_id", SPOT_CHECK_ROWS
    )
    return nullify_non_finite(
        sample_df.select("row_id", "time_s", "amount", "is_fraud")
    )


def shuffle_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labeled rows in a reproducible random order and return each row's position."""
    path = work_folder(spark, "shuffled")
    sampling.shuffle_rows(
        read_table(spark, data_dir, "labeled_batches"), "labeled_id"
    ).write.parquet(path)
    return spark.read.schema(
        "labeled_id bigint, data_version string, shuffle_rank bigint"
    ).parquet(path)


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbors of each minority-class row in the current data version."""
    return exact_neighbors(
        _find_current_minority(spark, data_dir).points
    ).withColumnRenamed("id", "labeled_id")


def fraud_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors of each historical fraud transaction, with recall well above 90%."""
    fraud_df = with_features_where(
        clean_history(spark, data_dir), "is_fraud = 1", "row_id"
    )
    return approximate_neighbors(
        to_feature_vectors(fraud_df, "row_id")
    ).withColumnRenamed("id", "row_id")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic rows with SMOTE to balance the classes in the current data version."""
    return generate_smote_samples(_find_current_minority(spark, data_dir))


def _find_current_minority(spark: SparkSession, data_dir: str) -> MinorityClass:
    labeled_df = filter_binary_labeled(
        read_version_rows(
            spark, data_dir, version_name(resolve_version_pointer(spark, data_dir))
        )
    )
    return find_minority_class(
        with_features(labeled_df, time_sort_keys("labeled_id")), "labeled_id"
    )
