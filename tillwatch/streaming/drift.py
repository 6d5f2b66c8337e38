"""Streaming drift monitoring jobs."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.drift import PSI_BINS
from tillwatch.functions.numbers import literal
from tillwatch.functions.times import timestamp_literal, utc_now
from tillwatch.operators.drift import (
    MIN_MEAN_P_VALUE,
    DriftRules,
    Report,
    DriftDataset,
    build_failure_report,
    build_drift_report,
    prepare_drift_dataset,
    extract_report_gauges,
)
from tillwatch.operators.messages import (
    decode_messages,
    deduplicate_messages,
    valid_messages,
)
from tillwatch.operators.psi import psi_by_group
from tillwatch.operators.runs import latest_retrained
from tillwatch.operators.scoring import ModelBundle
from tillwatch.operators.series import to_metric_samples
from tillwatch.plans.drift import reference_side
from tillwatch.schemas import KEY_COLUMNS, MESSAGE_ID_COLUMNS, MODEL_RUNS, RUN_ARTIFACTS
from tillwatch.session import unless_set
from tillwatch.sources.files import (
    Journal,
    append_load_if_absent,
    get_folder_fingerprint,
    list_names,
    write_parquet_if_absent,
    read_folder,
)
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.models import DEFAULT_SERVICE, row_to_bundle, load_bundle
from tillwatch.sources.staging import get_corrupt_file_path, read_staging, watch_staging
from tillwatch.sources.tables import read_history
from tillwatch.sources.topics import watch_topic
from tillwatch.sources.versions import VersionStore
from tillwatch.streaming.runner import start_stream

log = logging.getLogger(__name__)

CHECK_INTERVAL_SECONDS = 300

# Spark's default open cost adds 4 MB per file, which would pack only a few small staging files into each task.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "256k"}


def monitor_drift(
    spark: SparkSession,
    staging_dir: str,
    reference_path: str,
    bundle_path: str,
    report_dir: str,
    alert_dir: str,
    progress_dir: str,
    reference_version: str | None = None,
    psi_bins: int = PSI_BINS,
    drift_threshold: float = MIN_MEAN_P_VALUE,
    every_seconds: float | None = CHECK_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Check all staged data for drift whenever new batches arrive, and append each report to ``report_dir``.

    The reference is the export at ``reference_path`` or, if ``reference_version`` is set, that version of the store
    at that path. Each check picks up changes to the reference and the model. Reports that trigger an alert are also
    written to ``alert_dir``.
    """
    checker = StagingDriftChecker(
        spark, staging_dir, reference_path, DriftRules(psi_bins, drift_threshold)
    )
    checker.prepare(load_bundle(spark, bundle_path), reference_version)
    reports = Journal(spark, report_dir)
    alerts = Journal(spark, alert_dir)

    def run_check(now: datetime) -> Report:
        return checker.check(load_bundle(spark, bundle_path), now, reference_version)

    def check_and_report(load_id: str) -> None:
        report = reports.get(load_id) or run_check_safely(run_check, utc_now())
        reports.append(report, load_id)
        if report["alert_triggered"]:
            alerts.append(report, load_id)

    if not list_names(spark, staging_dir):
        check_and_report("nothing_staged")
    return start_stream(
        watch_staging(spark, staging_dir),
        lambda _, load_id: check_and_report(load_id),
        progress_dir,
        every_seconds,
    )


def monitor_deployments(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str,
    runs_path: str,
    artifacts_path: str,
    bundle_path: str,
    report_dir: str,
    samples_dir: str,
    progress_dir: str,
    service: str = DEFAULT_SERVICE,
    psi_bins: int = PSI_BINS,
    drift_threshold: float = MIN_MEAN_P_VALUE,
    every_seconds: float | None = CHECK_INTERVAL_SECONDS,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Monitor staged data for drift as a service's training data and model change, and publish timestamped gauges.

    Each check uses the store's current version as the reference and scores with the service's latest loadable
    retrained model, falling back to the local bundle. The report records the data version and run ID. A failed
    check publishes no gauges.
    """
    checker = StagingDriftChecker(
        spark, staging_dir, store_dir, DriftRules(psi_bins, drift_threshold)
    )
    store = VersionStore(spark, store_dir)
    reports = Journal(spark, report_dir)

    def run_check(now: datetime) -> Report:
        runs_df = read_folder(spark, runs_path, MODEL_RUNS)
        artifacts_df = read_folder(spark, artifacts_path, RUN_ARTIFACTS)
        if run := latest_retrained(runs_df, artifacts_df, service, now).first():
            bundle = row_to_bundle(
                artifacts_df.filter(col("artifact_uri") == run.artifact_uri).first()
            )
        else:
            bundle = load_bundle(spark, bundle_path)
        return checker.check(bundle, now, store.current_version) | {
            "run_id": run and run.run_id
        }

    def process_batch(_: DataFrame, load_id: str) -> None:
        report = reports.get(load_id) or run_check_safely(run_check, clock())
        reports.append(report, load_id)
        if report["status"] != "error":
            append_load_if_absent(
                _gauge_samples(spark, report, service), samples_dir, load_id
            )

    return start_stream(
        watch_staging(spark, staging_dir), process_batch, progress_dir, every_seconds
    )


class StagingDriftChecker:
    """Runs drift checks on a staging folder, caching the scored reference until it or the model changes."""

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        reference_path: str,
        rules: DriftRules = DriftRules(),
    ):
        self.spark = spark
        self.staging_dir = staging_dir
        self.reference_path = reference_path
        self.rules = rules
        self._prepared_for = self._reference = None

    def prepare(self, bundle: ModelBundle, version: str | None = None) -> DriftDataset:
        """Return the scored reference dataset, recomputing it if the cache is stale. See ``reference_side``."""
        cache_key = (
            bundle,
            version,
            get_folder_fingerprint(self.spark, self.reference_path),
        )
        if cache_key != self._prepared_for:
            self._reference = reference_side(
                self.spark, self.reference_path, version, bundle
            )
            self._prepared_for = cache_key
        return self._reference

    def check(
        self, bundle: ModelBundle, checked_at: datetime, version: str | None = None
    ) -> Report:
        """Compare all staged rows with the reference. Corrupt staging files are skipped and listed in the report."""
        reference = self.prepare(bundle, version)
        corrupt_paths = []
        while True:
            try:
                with unless_set(self.spark, _SMALL_FILES_CONF):
                    current = prepare_drift_dataset(
                        read_staging(self.spark, self.staging_dir, corrupt_paths),
                        ["staging_id"],
                        bundle,
                    )
                    report = build_drift_report(
                        reference, current, checked_at, rules=self.rules
                    )
                return report | {
                    "data_version": version,
                    "damaged_files": corrupt_paths,
                }
            except Exception as error:
                if (
                    corrupt_path := get_corrupt_file_path(error)
                ) is None or corrupt_path in corrupt_paths:
                    raise
                corrupt_paths.append(corrupt_path)


def run_check_safely(
    check_fn: Callable[[datetime], Report], checked_at: datetime
) -> Report:
    """Run a drift check, returning a report with status 'error' on failure so that the monitor keeps running."""
    try:
        return check_fn(checked_at)
    except Exception as error:
        log.warning("The drift check failed", exc_info=True)
        return build_failure_report(error, checked_at)


def _gauge_samples(spark: SparkSession, report: Report, service: str) -> DataFrame:
    checked_at = expr(timestamp_literal(datetime.fromisoformat(report["timestamp"])))
    base_df = spark.range(1, numPartitions=1).select(
        checked_at.alias("sampled_at"), lit(service).alias("service")
    )
    return to_metric_samples(
        base_df,
        [
            (metric, "map()", literal(value))
            for metric, value in extract_report_gauges(report).items()
        ],
    )


def daily_psi_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_daily_psi``."""
    schema = "event_day date, column_name string, current_n bigint, psi double, status string"
    return KeyedTable(spark, folder, schema, ["event_day", "column_name"])


def track_daily_psi(
    spark: SparkSession,
    topic: str,
    reference_path: str,
    output_dir: str,
    progress_dir: str,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain the population stability index (PSI) of the key columns of valid messages, per event day.

    A single late outlier shifts all of a day's bin edges, so bin counts cannot be updated incrementally. Instead,
    each message's five key column values are stored, partitioned by day, and PSI is recomputed for the days
    affected by each micro-batch.
    """
    reference_df = read_history(spark, reference_path)
    table = daily_psi_table(spark, output_dir)
    values_dir = f"{progress_dir}/values"

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if days := batch_df.agg(collect_set("event_day")).first()[0]:
            write_parquet_if_absent(
                spark,
                batch_df.write.partitionBy("event_day"),
                f"{values_dir}/load={load_id}",
            )
            affected_df = (
                spark.read.schema(batch_df.schema)
                .parquet(values_dir)
                .filter(col("event_day").isin(days))
            )
            table.upsert(
                psi_by_group(
                    reference_df,
                    affected_df,
                    KEY_COLUMNS,
                    ["event_day"],
                    MESSAGE_ID_COLUMNS,
                ).drop("is_max"),
                load_id,
            )

    valid_df = valid_messages(
        decode_messages(deduplicate_messages(watch_topic(spark, topic)))
    )
    values_df = valid_df.select(
        *MESSAGE_ID_COLUMNS, *KEY_COLUMNS, to_date("sent_at").alias("event_day")
    )
    return start_stream(values_df, process_batch, progress_dir, every_seconds)
