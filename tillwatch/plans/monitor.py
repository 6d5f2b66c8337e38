"""Handle drift reports: record alerts, retrain if the cooldown and data volume allow, and decide whether to deploy."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import utc_now
from tillwatch.operators.boosting import BoostingParams
from tillwatch.operators.drift import Report, build_drift_report
from tillwatch.operators.retraining import (
    COOLDOWN_SECONDS,
    MIN_RETRAIN_ROWS,
    check_data_sufficiency,
)
from tillwatch.operators.scoring import ModelBundle
from tillwatch.plans.drift import load_drift_datasets
from tillwatch.plans.training import STANDARD_BOOSTING, TrainingResult, retrain_model
from tillwatch.sources.files import Document, Journal
from tillwatch.sources.models import CANDIDATE, DEPLOYED, ModelRegistry, load_bundle
from tillwatch.sources.staging import read_staging
from tillwatch.sources.versions import VersionStore

log = logging.getLogger(__name__)

DECISION_SCHEMA = (
    "check_no int, checked_at timestamp_ntz, alert_triggered boolean, total_records bigint, decision string, "
    "old_f1 double, new_f1 double, new_auprc double, should_deploy boolean, run_id string, error string, "
    "last_retrain_at timestamp_ntz"
)


@dataclass(frozen=True)
class RetrainMonitor:
    """Makes retraining and deployment decisions from drift reports.

    State is persisted in the decision log under ``folder``, so it survives restarts.
    """

    registry: ModelRegistry
    folder: str
    auto_retrain: bool = True
    auto_deploy: bool = False

    def respond(
        self,
        report: Report,
        deployed_bundle: ModelBundle,
        total_records: int,
        retrain: Callable[[], TrainingResult],
        key: str | None = None,
    ) -> Document:
        """Return the decision for a report as of its timestamp. A repeated ``key`` reuses the recorded decision."""
        if report["alert_triggered"]:
            self._journal("alerts").append(report, key)
        decisions = self._journal("decisions")
        record = decisions.get(key) if key else None
        if record is None:
            record = self._decide(
                report, deployed_bundle, total_records, retrain, decisions.last() or {}
            )
            decisions.append(record, key)
        if self.auto_deploy and record["should_deploy"]:
            self.registry.save(self.registry.load(CANDIDATE), DEPLOYED)
        return record

    def decisions(self) -> DataFrame:
        """Return all recorded decisions."""
        return self._journal("decisions").table(DECISION_SCHEMA)

    def _decide(
        self,
        report: Report,
        deployed_bundle: ModelBundle,
        total_records: int,
        retrain: Callable[[], TrainingResult],
        previous_record: Document,
    ) -> Document:
        record = {
            "check_no": previous_record.get("check_no", 0) + 1,
            "checked_at": report["timestamp"],
            "alert_triggered": report["alert_triggered"],
            "total_records": total_records,
            "old_f1": deployed_bundle.metrics.get("F1", 0.0),
            "should_deploy": False,
            "last_retrain_at": previous_record.get("last_retrain_at"),
        }
        if skip_reason := self._obstacle(record):
            return record | {"decision": skip_reason}
        try:
            result = retrain()
        except Exception as error:
            log.warning("Retraining failed", exc_info=True)
            return record | {"decision": "failed", "error": str(error)}
        return record | {
            "decision": "retrained",
            "run_id": result.run_id,
            "new_f1": result.bundle.metrics["F1"],
            "new_auprc": result.bundle.metrics["AUPRC"],
            "should_deploy": result.bundle.metrics["F1"] > record["old_f1"],
            "last_retrain_at": record["checked_at"],
        }

    def _obstacle(self, record: Document) -> str | None:
        if not record["alert_triggered"]:
            return "no_alert"
        if not self.auto_retrain:
            return "retraining_off"
        if record["last_retrain_at"]:
            elapsed = datetime.fromisoformat(
                record["checked_at"]
            ) - datetime.fromisoformat(record["last_retrain_at"])
            if elapsed < timedelta(seconds=COOLDOWN_SECONDS):
                return "cooldown"
        return "too_little_data" if record["total_records"] < MIN_RETRAIN_ROWS else None

    def _journal(self, name: str) -> Journal:
        return Journal(self.registry.spark, f"{self.folder}/{name}")


def check_and_retrain(
    spark: SparkSession,
    reference_path: str,
    bundle_path: str,
    staging_path: str,
    store_dir: str,
    model_dir: str,
    monitor_dir: str,
    auto_retrain: bool = True,
    auto_deploy: bool = False,
    now: datetime | None = None,
    params: BoostingParams = STANDARD_BOOSTING,
) -> Document:
    """Run a drift check, retrain on the current version if needed, and record the decision."""
    deployed_bundle = load_bundle(spark, bundle_path)
    report = build_drift_report(
        *load_drift_datasets(spark, reference_path, staging_path, deployed_bundle),
        now or utc_now(),
    )
    sufficiency = check_data_sufficiency(
        read_staging(spark, staging_path), VersionStore(spark, store_dir).load()
    ).first()
    monitor = RetrainMonitor(
        ModelRegistry(spark, model_dir), monitor_dir, auto_retrain, auto_deploy
    )
    return monitor.respond(
        report,
        deployed_bundle,
        sufficiency.total_records,
        lambda: retrain_model(spark, store_dir, model_dir, params=params),
    )
