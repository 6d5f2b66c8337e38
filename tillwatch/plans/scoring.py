"""Scoring staged transactions in one batch."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import make_timestamped_name
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.features import (
    source_columns,
    with_amount_features,
    with_time_gaps,
)
from tillwatch.operators.scoring import with_prediction
from tillwatch.schemas import PAYLOAD_COLUMNS
from tillwatch.session import materialize
from tillwatch.sources.files import require_stored_columns
from tillwatch.sources.live import append_live
from tillwatch.sources.models import load_serving_bundle
from tillwatch.sources.staging import read_staging


def score_staging(
    spark: SparkSession, staging_path: str, bundle_path: str, live_dir: str
) -> DataFrame:
    """Score all staged rows with the serving model, append them to the live table and return the responses."""
    bundle = load_serving_bundle(spark, bundle_path)
    staged = read_staging(spark, staging_path)
    require_stored_columns(spark, staging_path, source_columns(bundle.features))
    row_count = staged.count()
    with_gaps = with_time_gaps(
        staged, ["staging_id"], rows=row_count, rank="serving_no"
    )
    scored = with_prediction(
        with_amount_features(with_gaps, bundle.reference_stats), bundle
    )
    response_cols = ("fraud_probability", "prediction", "message")
    scored = materialize(
        scored.selectExpr("staging_id", "serving_no", *PAYLOAD_COLUMNS, *response_cols)
    )
    append_live(
        nullify_non_finite(scored), row_count, live_dir, make_timestamped_name()
    )
    return scored.selectExpr("staging_id", "time_s AS transaction_time", *response_cols)
