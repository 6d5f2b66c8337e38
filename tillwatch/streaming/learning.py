"""End-to-end continuous training job: stage, score, label, check for drift, retrain and deploy improved models."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.classification import confusion_counts, classification_metrics
from tillwatch.functions.times import utc_now
from tillwatch.operators.boosting import BoostingParams
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.labels import (
    to_version_rows,
    build_label_lookup,
    label_staged,
    with_export_label,
)
from tillwatch.operators.messages import (
    decode_messages,
    deduplicate_messages,
    valid_messages,
)
from tillwatch.operators.retraining import check_data_sufficiency
from tillwatch.operators.runs import compare_to_baseline
from tillwatch.operators.scoring import ModelBundle, score_messages
from tillwatch.plans.labeling import extend_current_version, read_newly_labeled
from tillwatch.plans.monitor import RetrainMonitor
from tillwatch.plans.training import STANDARD_BOOSTING, TrainingResult, refresh_model
from tillwatch.session import materialize, run_concurrently, stored, work_folder
from tillwatch.sources.files import Document, Journal, append_load_if_absent
from tillwatch.sources.live import read_live
from tillwatch.sources.models import DEPLOYED, ModelRegistry
from tillwatch.sources.staging import read_staging
from tillwatch.sources.tables import read_export
from tillwatch.sources.topics import watch_topic
from tillwatch.sources.versions import VersionStore
from tillwatch.streaming.drift import StagingDriftChecker, run_check_safely
from tillwatch.streaming.runner import start_stream
from tillwatch.streaming.scoring import write_scoring_outputs
from tillwatch.streaming.staging import write_staging_batch

CYCLE_SCHEMA = (
    "check_no int, checked_at timestamp_ntz, messages bigint, staged_rows bigint, scored_rows bigint, "
    "rejected_rows bigint, labeled_rows bigint, served_by string, live_f1 double, drift_status string, "
    "drift_score double, max_psi double, ks_statistic double, alert_triggered boolean, total_records bigint, "
    "decision string, old_f1 double, new_f1 double, new_auprc double, f1_over_baseline double, should_deploy boolean"
)


@dataclass(frozen=True)
class Workspace:
    """Directory layout of a deployment. Each directory uses the same format as the standalone jobs."""

    staging: str
    live: str
    errors: str
    labeled: str
    store: str
    mixed: str
    models: str
    monitor: str
    cycles: str
    progress: str

    @classmethod
    def at(cls, root: str) -> "Workspace":
        """Return a workspace with one subdirectory of ``root`` per field."""
        return cls(**{name: f"{root}/{name}" for name in cls.__dataclass_fields__})


def run_learning_loop(
    spark: SparkSession,
    topic: str,
    export_path: str,
    workspace_dir: str,
    every_seconds: float | None = None,
    params: BoostingParams = STANDARD_BOOSTING,
) -> StreamingQuery:
    """Stage, score, label and monitor a topic's messages, retrain on drift, and deploy models with a better F1.

    Newly labeled rows count towards the data sufficiency check and are added to the current data version before
    each retrain. The workspace must already have a deployed model. Training blocks scoring; use the standalone
    jobs to avoid this.
    """
    loop = _LearningLoop(spark, export_path, Workspace.at(workspace_dir), params)
    messages_df = decode_messages(deduplicate_messages(watch_topic(spark, topic)))
    return start_stream(
        messages_df, loop.run_cycle, loop.folders.progress, every_seconds
    )


def read_cycles(spark: SparkSession, workspace_dir: str) -> DataFrame:
    """Return one row per micro-batch with its input counts, serving model, metrics and retraining decision."""
    return Journal(spark, Workspace.at(workspace_dir).cycles).table(CYCLE_SCHEMA)


class _LearningLoop:
    def __init__(
        self,
        spark: SparkSession,
        export_path: str,
        folders: Workspace,
        params: BoostingParams,
    ):
        self.spark = spark
        self.export_path = export_path
        self.folders = folders
        self.params = params
        self.registry = ModelRegistry(spark, folders.models)
        self.monitor = RetrainMonitor(self.registry, folders.monitor, auto_deploy=True)
        self.cycles = Journal(spark, folders.cycles)
        self.bundle: ModelBundle = self.registry.load(DEPLOYED)
        self.lookup = stored(build_label_lookup(read_export(spark, export_path)))
        self.store = VersionStore(spark, folders.store)
        self.checker = StagingDriftChecker(spark, folders.staging, export_path)

    def run_cycle(self, decoded_df: DataFrame, load_id: str) -> None:
        """Process one micro-batch. Every step is idempotent, so an interrupted cycle is safe to retry."""
        input_counts = decoded_df.selectExpr(
            "count(*) AS messages",
            "count_if(status != 'malformed') AS staged_rows",
            "count_if(status = 'valid') AS scored_rows",
            "count_if(status != 'valid') AS rejected_rows",
        ).first()
        if input_counts.messages == 0 or self.cycles.get(load_id):
            return
        labeling_stats, serving_stats, _ = run_concurrently(
            self.spark,
            lambda: self._stage_and_label(decoded_df, load_id),
            lambda: self._serve(decoded_df, load_id),
            lambda: self.checker.prepare(self.bundle),
        )
        report = run_check_safely(partial(self.checker.check, self.bundle), utc_now())
        labeled_df = union_by_name(
            [self.store.load(), read_newly_labeled(self.store, self.folders.labeled)]
        )
        sufficiency_df = check_data_sufficiency(
            read_staging(
                self.spark, self.folders.staging, report.get("damaged_files", ())
            ),
            labeled_df,
        )
        decision = self.monitor.respond(
            report,
            self.bundle,
            sufficiency_df.first().total_records,
            self._retrain,
            load_id,
        )
        if decision["should_deploy"]:
            self.bundle = self.registry.load(DEPLOYED)
        drift_stats = {
            "drift_status": report["status"],
            **report.get("data_drift", {}),
            **report.get("concept_drift", {}),
        }
        self.cycles.append(
            input_counts.asDict()
            | labeling_stats
            | serving_stats
            | drift_stats
            | decision
            | self._standing(decision),
            load_id,
        )

    def _stage_and_label(self, decoded_df: DataFrame, load_id: str) -> Document:
        staged_df = read_staging(
            self.spark, write_staging_batch(decoded_df, load_id, self.folders.staging)
        )
        labeled_df = materialize(to_version_rows(label_staged(staged_df, self.lookup)))
        append_load_if_absent(labeled_df, self.folders.labeled, load_id)
        return {"labeled_rows": labeled_df.count()}

    def _serve(self, decoded_df: DataFrame, load_id: str) -> Document:
        scored_df = materialize(valid_messages(score_messages(decoded_df, self.bundle)))
        write_scoring_outputs(
            scored_df, decoded_df, load_id, self.folders.live, self.folders.errors
        )
        labeled_df = with_export_label(scored_df, self.lookup, ["msg_offset"])
        metrics_df = labeled_df.selectExpr(
            *confusion_counts("prediction", "export_label")
        ).selectExpr(*classification_metrics())
        return {
            "served_by": self.bundle.notes.get("version", "initial"),
            "live_f1": metrics_df.first().f1_score,
        }

    def _retrain(self) -> TrainingResult:
        """Retrain on the extended data version with an empty live input.

        The version already includes the messages, so adding them as live rows could cause train/test leakage.
        """
        folders = self.folders
        requests_dir = work_folder(self.spark, "requests")
        extend_current_version(self.spark, folders.labeled, folders.store)
        read_live(self.spark, folders.live, "msg_offset bigint").filter(
            "msg_offset IS NULL"
        ).write.parquet(requests_dir)
        return refresh_model(
            self.spark,
            folders.store,
            requests_dir,
            self.export_path,
            folders.mixed,
            folders.models,
            params=self.params,
        )

    def _standing(self, decision: Document) -> Document:
        """Return the new model's F1 improvement over the service's best initial run."""
        if "run_id" not in decision:
            return {}
        comparison_df = compare_to_baseline(self.registry.runs()).filter(
            col("run_id") == decision["run_id"]
        )
        return {"f1_over_baseline": comparison_df.first().f1_improvement}
