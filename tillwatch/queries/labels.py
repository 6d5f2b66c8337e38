"""Queries that label staged and live transactions from the export and build training sets from them."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.labels import (
    label_coverage,
    label_live,
    build_label_lookup,
    label_staged,
    unmatched_rows,
)
from tillwatch.operators.mixing import with_origin
from tillwatch.plans.labeling import label_batches
from tillwatch.plans.mixing import prepare_training_set
from tillwatch.queries.versions import build_current_version_store
from tillwatch.schemas import AMOUNT_FEATURES, PAYLOAD_COLUMNS, TIME_FEATURES
from tillwatch.session import materialize, work_folder
from tillwatch.sources.files import read_folder
from tillwatch.sources.tables import read_table, table_path


def label_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label of the last export row for each (time, amount) key, flagging keys with conflicting labels."""
    return build_label_lookup(read_table(spark, data_dir, "raw_transactions"))


def with_resolved_labels(
    staged: DataFrame, data_dir: str, computed_column: str
) -> DataFrame:
    """Return a column computed over all staged rows, along with labels resolved from their batch or the export."""
    projected = materialize(
        staged.select(
            "staging_id", "batch_name", "time_s", "amount", "is_fraud", computed_column
        )
    )
    return label_staged(projected, label_lookup_table(staged.sparkSession, data_dir))


def label_staging_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labeling job and return the stored rows with the source of each label."""
    store_dir = work_folder(spark, "store")
    label_batches(
        spark,
        table_path(data_dir, "staging_batches"),
        table_path(data_dir, "raw_transactions"),
        store_dir,
    )
    schema = "staging_id bigint, batch_name string, time_s double, amount double, is_fraud double, label_source string"
    labeled = read_folder(spark, store_dir, schema)
    return labeled.withColumn("is_fraud", labeled["is_fraud"].cast("int"))


def label_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging batch that can be labeled from the export."""
    return label_coverage(
        read_table(spark, data_dir, "staging_batches"),
        label_lookup_table(spark, data_dir),
    )


def unmatched_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that cannot be labeled from the export, with the reason."""
    unmatched = unmatched_rows(
        read_table(spark, data_dir, "staging_batches"),
        label_lookup_table(spark, data_dir),
    )
    return unmatched.select("staging_id", "batch_name", "time_s", "amount", "reason")


def label_live_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every served prediction with its ground truth label, if available."""
    labeled = label_live(
        read_table(spark, data_dir, "live_predictions"),
        label_lookup_table(spark, data_dir),
    )
    return labeled.select(
        "live_id",
        "time_s",
        "amount",
        "prediction",
        "fraud_probability",
        "is_fraud",
        "matched",
    )


def union_labeled_and_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all labeled and live rows by column name, filling missing columns with null."""
    labeled = with_origin(
        read_table(spark, data_dir, "labeled_batches"), "labeled", "labeled_id"
    )
    live = with_origin(
        read_table(spark, data_dir, "live_predictions"), "live", "live_id"
    )
    labeled_columns = ("data_version", "is_fraud", "source_meta.msg_offset")
    live_columns = ("prediction", "fraud_probability", "prediction_time")
    combined = nullify_non_finite(union_by_name([labeled, live]))
    return combined.selectExpr(
        "origin", "source_id", *PAYLOAD_COLUMNS, *labeled_columns, *live_columns
    )


def prepare_mixed_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a training set with a 75:25 mix of the current version and sampled, newly labeled live rows."""
    live_path = table_path(data_dir, "live_predictions")
    export_path = table_path(data_dir, "raw_transactions")
    training_set = prepare_training_set(
        spark,
        build_current_version_store(spark, data_dir).root,
        live_path,
        export_path,
        work_folder(spark, "mixed"),
    )
    return training_set.rows.select(
        "origin",
        "source_id",
        "time_s",
        "amount",
        "is_fraud",
        *AMOUNT_FEATURES,
        *TIME_FEATURES
    )
