"""Join late-arriving labels from the labeled export to transactions on time and amount.

The join key is not unique, and a billing run can skew it heavily. The export is therefore
deduplicated to one row per key before the join, and hot keys are salted.
For a single batch or micro-batch, the export is filtered to the keys in that batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwatch.functions.classification import class_counts
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.frames import aggregate
from tillwatch.operators.joins import broadcast_lookup_join, lookup_join
from tillwatch.session import run_concurrently, stored

LABEL_KEY = ("time_s", "amount")

# Each key and its label take about 100 bytes when broadcast.
MAX_BROADCAST_KEYS = 250_000


def build_label_lookup(export_df: DataFrame) -> DataFrame:
    """Deduplicate the export by join key, keeping the last row's label even if it is null.

    key_rows is the row count for the key, and conflicting flags keys whose labels disagree.
    """
    return aggregate(
        nullify_non_finite(export_df.select("row_id", *LABEL_KEY, "is_fraud")),
        LABEL_KEY,
        "max(row_id) AS row_id",
        "max_by(is_fraud, row_id) AS is_fraud",
        "count(*) AS key_rows",
        "coalesce(min(is_fraud) < max(is_fraud), false) AS conflicting",
    )


def with_export_label(
    df: DataFrame, lookup_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Add export_label and matched (whether the row's key exists in the export). The row count is preserved."""
    labels_df = lookup_df.selectExpr(
        *LABEL_KEY, "is_fraud AS export_label", "true AS matched"
    )
    cleaned_df = nullify_non_finite(df, *LABEL_KEY)
    if cleaned_df.count() <= MAX_BROADCAST_KEYS:
        joined_df = broadcast_lookup_join(cleaned_df, labels_df, LABEL_KEY)
    else:
        joined_df = lookup_join(cleaned_df, labels_df, LABEL_KEY, id_cols)
    return joined_df.withColumn("matched", expr("matched IS NOT NULL"))


def label_live(live_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add is_fraud and matched to served predictions, keeping rows that have no label yet."""
    return with_export_label(live_df, lookup_df, ["live_id"]).withColumnRenamed(
        "export_label", "is_fraud"
    )


def label_staged(staged_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Resolve is_fraud for every staged row and record its source in label_source.

    A fully labeled batch keeps its labels ('own'). In any other batch, every row takes
    the export's label ('lookup'), which is null if the export has none.
    """
    batches_df = aggregate(
        staged_df, ["batch_name"], "bool_and(is_fraud IS NOT NULL) AS _own"
    )
    labeled_batches_df, export_labeled_df = run_concurrently(
        staged_df.sparkSession,
        lambda: stored(batches_df.filter("_own")),
        lambda: with_export_label(staged_df, lookup_df, ["staging_id"]),
    )
    label_exprs = {
        "is_fraud": expr("IF(_own, is_fraud, export_label)"),
        "label_source": expr("IF(_own, 'own', 'lookup')"),
    }
    joined_df = lookup_join(
        export_labeled_df,
        labeled_batches_df,
        ["batch_name"],
        ["staging_id"],
        keys_from=staged_df,
    )
    return joined_df.withColumns(label_exprs).drop("_own", "export_label", "matched")


def to_version_rows(resolved_df: DataFrame) -> DataFrame:
    """Return the labeled rows from ``label_staged``, ready to be stored as training data."""
    return nullify_non_finite(resolved_df.filter("is_fraud IS NOT NULL")).withColumn(
        "labeled_id", col("staging_id")
    )


def labeling_outcomes(resolved_df: DataFrame) -> DataFrame:
    """Summarize ``label_staged`` output per batch: staged, labeled and per-class counts, and whether any row was labeled."""
    return aggregate(
        resolved_df,
        ["batch_name"],
        "count(*) AS staged_rows",
        "count(is_fraud) AS records",
        *class_counts(),
        "count(is_fraud) > 0 AS success",
    )


def label_coverage(staged_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Report the export's label coverage per batch, with counts of null labels, unmatched rows and changed labels."""
    return aggregate(
        with_export_label(staged_df, lookup_df, ["staging_id"]),
        ["batch_name"],
        "count(*) AS total_rows",
        "count(export_label) AS labeled_rows",
        "count_if(matched AND export_label IS NULL) AS null_label_rows",
        "count_if(NOT matched) AS unmatched_rows",
        "count(export_label) / count(*) AS coverage",
        "count_if(is_fraud != export_label) AS changed_rows",
    )


def unmatched_rows(staged_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the staged rows with no label in the export, with the reason: 'no_match' or 'null_label'."""
    unlabeled_df = with_export_label(staged_df, lookup_df, ["staging_id"]).filter(
        "export_label IS NULL"
    )
    reason = expr("IF(matched, 'null_label', 'no_match')")
    return unlabeled_df.withColumn("reason", reason).drop("export_label", "matched")
