"""Label staged batches and save the results to the version store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.times import make_timestamped_name
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.labels import (
    to_version_rows,
    build_label_lookup,
    label_staged,
    labeling_outcomes,
)
from tillwatch.operators.ordering import with_rank
from tillwatch.schemas import LABELED_BATCHES
from tillwatch.session import materialize
from tillwatch.sources.files import read_folder
from tillwatch.sources.staging import read_staging
from tillwatch.sources.tables import read_export
from tillwatch.sources.versions import VersionStore

log = logging.getLogger(__name__)

_LAST_STAGING_ID_KEY = "last_staging_id"


@dataclass(frozen=True)
class LabelingResult:
    """Result of a labeling job: the version written or the failure reason, plus per-batch outcomes."""

    version: str | None
    failure: str | None
    outcomes: DataFrame


def label_batches(
    spark: SparkSession,
    staging_path: str,
    export_path: str,
    store_dir: str,
    batch_name: str | None = None,
    as_next_version: bool = False,
) -> LabelingResult:
    """Label one or all staged batches and save the successfully labeled rows.

    By default, rows are saved under a timestamped name and the current version pointer is unchanged. With
    ``as_next_version``, they become the current training data. Per-batch outcomes are written to the store's reports.
    """
    resolved = resolve_labels(spark, staging_path, export_path, batch_name)
    outcomes = labeling_outcomes(resolved)
    staged_count, labeled_count = resolved.selectExpr(
        "count(*)", "count(is_fraud)"
    ).first()
    if labeled_count == 0:
        failure = (
            "No row got a label"
            if staged_count
            else f"No staged batch {batch_name or 'at all'} in {staging_path}"
        )
        log.error("Labeling failed: %s", failure)
        return LabelingResult(None, failure, outcomes)

    store = VersionStore(spark, store_dir)
    if as_next_version:
        version = store.save(to_version_rows(resolved), notes={"origin": staging_path})
    else:
        version = make_timestamped_name()
        store.write(to_version_rows(resolved), version)
    outcomes.write.mode("overwrite").json(f"{store_dir}/reports/{version}")
    log.info(
        "Labeled %d of %d staged rows as version %s",
        labeled_count,
        staged_count,
        version,
    )
    return LabelingResult(version, None, outcomes)


def read_newly_labeled(store: VersionStore, labeled_dir: str) -> DataFrame:
    """Read the rows labeled by the streaming job that are above the current version's high-water mark."""
    labeled = read_folder(store.spark, labeled_dir, LABELED_BATCHES)
    last_staging_id = store.metadata(store.current_version).get(_LAST_STAGING_ID_KEY)
    return (
        labeled
        if last_staging_id is None
        else labeled.filter(col("labeled_id") > last_staging_id)
    )


def extend_current_version(
    spark: SparkSession, labeled_dir: str, store_dir: str
) -> str:
    """Save the current version plus the newly labeled rows as the next version, and return its name.

    Rows must arrive in ``labeled_dir`` in staging id order. If there are no new rows, nothing is saved and the
    current version's name is returned.
    """
    store = VersionStore(spark, store_dir)
    current_rows = store.load()
    new_rows = read_newly_labeled(store, labeled_dir)
    row_count, last_staging_id = new_rows.agg(count("*"), F.max("labeled_id")).first()
    if not row_count:
        return store.current_version
    id_offset = current_rows.agg(F.max("labeled_id")).first()[0] or 0
    renumbered = with_rank(
        new_rows, ["labeled_id"], "_place", rows=row_count
    ).withColumn("labeled_id", col("_place") + id_offset)
    metadata = {
        "origin": labeled_dir,
        "extends": store.current_version,
        _LAST_STAGING_ID_KEY: last_staging_id,
    }
    return store.save(
        union_by_name([current_rows, renumbered.drop("_place")]), notes=metadata
    )


def resolve_labels(
    spark: SparkSession,
    staging_path: str,
    export_path: str,
    batch_name: str | None = None,
) -> DataFrame:
    """Resolve labels for one or all staged batches. Rows that remain unlabeled are included in the result."""
    staged = read_staging(spark, staging_path)
    if batch_name is not None:
        staged = staged.filter(col("batch_name") == batch_name)
    return materialize(
        label_staged(staged, build_label_lookup(read_export(spark, export_path)))
    )
