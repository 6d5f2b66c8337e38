"""Read and write the live table of scored, unlabeled transactions and their predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.numbers import literal
from tillwatch.functions.times import utc_now
from tillwatch.schemas import LIVE_PREDICTIONS, PAYLOAD_COLUMNS
from tillwatch.sources.files import append_load_if_absent, read_folder, reserve_ids


def append_live(
    scored_df: DataFrame,
    rows: int,
    live_dir: str,
    load_id: str,
    extra_cols: Sequence[str] = (),
) -> None:
    """Append scored rows as a single load, leaving existing rows unchanged.

    serving_no must run from 1 to ``rows``. New live_id values continue the table's sequence in that order.
    """
    id_offset = reserve_ids(scored_df.sparkSession, live_dir, "live_id", rows, load_id)
    live_df = scored_df.selectExpr(
        f"{literal(id_offset)} + serving_no AS live_id",
        *PAYLOAD_COLUMNS,
        "prediction",
        "fraud_probability",
        f"'{utc_now().isoformat()}' AS prediction_time",
        *extra_cols,
    )
    append_load_if_absent(live_df, live_dir, load_id)


def read_live(spark: SparkSession, path: str, extra_fields: str = "") -> DataFrame:
    """Read the live table. ``extra_fields`` is DDL for additional columns, which are null in loads that lack them."""
    return read_folder(
        spark, path, ", ".join(filter(None, [LIVE_PREDICTIONS, extra_fields]))
    )
