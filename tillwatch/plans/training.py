"""Initial model training and retraining: split, build features, balance classes, fit, tune, evaluate and save.

Amount statistics, class weights and synthetic rows are derived from the training set only. The threshold is tuned
on the validation set, and the test set is used only for evaluation.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from tillwatch.functions.classification import (
    DEFAULT_THRESHOLD,
    class_counts,
    predict_label,
)
from tillwatch.functions.times import utc_now
from tillwatch.operators.boosting import (
    BoostingParams,
    export_trees,
    get_fit_partition_count,
    fit_trees,
)
from tillwatch.operators.cleaning import time_sort_keys
from tillwatch.operators.evaluation import (
    classification_report,
    precision_recall_curve,
    summarize_curve,
)
from tillwatch.operators.features import (
    AmountStats,
    model_inputs,
    summarize_amounts,
    with_amount_features,
    with_time_gaps,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.mixing import REFERENCE_RATIO
from tillwatch.operators.oversampling import (
    to_training_rows,
    find_minority_class,
    generate_smote_samples,
)
from tillwatch.operators.runs import INITIAL_TRAINING, RETRAINING
from tillwatch.operators.sampling import HOLDOUT_FRACTION, stratified_split
from tillwatch.operators.scoring import ModelBundle, with_probability
from tillwatch.plans.ingest import write_cleaned
from tillwatch.plans.mixing import prepare_training_set
from tillwatch.schemas import EXPORT_COLUMNS, FEATURES
from tillwatch.session import job_defaults, materialize
from tillwatch.sources.files import require_stored_columns, write_json
from tillwatch.sources.models import CANDIDATE, DEPLOYED, ModelRegistry
from tillwatch.sources.tables import read_export
from tillwatch.sources.versions import VersionStore

log = logging.getLogger(__name__)

STANDARD_BOOSTING = BoostingParams()
SPLITS = ("train", "validation", "test")


class TrainingError(ValueError):
    """Raised when a model cannot be trained on the given data."""


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run. ``scored`` has every non-synthetic row with split_name, probability and prediction."""

    run_id: str
    bundle: ModelBundle
    scored: DataFrame
    class_report: list[Row]
    synthetic_rows: int


def train_model(
    spark: SparkSession,
    export_path: str,
    cleaned_path: str,
    model_dir: str,
    params: BoostingParams = STANDARD_BOOSTING,
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = HOLDOUT_FRACTION,
) -> TrainingResult:
    """Clean the export, train with the fraud class upweighted, and save the result as the deployed model."""
    if cleaned_path.rstrip("/") == export_path.rstrip("/"):
        raise ValueError(
            "The cleaned table would replace the export that it is made from"
        )
    require_stored_columns(spark, export_path, EXPORT_COLUMNS)
    cleaned = write_cleaned(read_export(spark, export_path), cleaned_path)
    run = _RunConfig(
        INITIAL_TRAINING, cleaned_path, params, test_share, validation_share
    )
    return run.train(cleaned, ["row_id"], ModelRegistry(spark, model_dir), DEPLOYED)


def retrain_model(
    spark: SparkSession,
    store_dir: str,
    model_dir: str,
    version: str | None = None,
    params: BoostingParams = STANDARD_BOOSTING,
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = HOLDOUT_FRACTION,
) -> TrainingResult:
    """Train on a stored version (default: current) with SMOTE oversampling, and save a candidate model."""
    store = VersionStore(spark, store_dir)
    version = store.current_version if version is None else version
    run = _RunConfig(RETRAINING, version, params, test_share, validation_share)
    return run.train(
        store.load(version), ["labeled_id"], ModelRegistry(spark, model_dir), CANDIDATE
    )


def refresh_model(
    spark: SparkSession,
    store_dir: str,
    live_path: str,
    export_path: str,
    mixed_dir: str,
    model_dir: str,
    reference_ratio: float = REFERENCE_RATIO,
    params: BoostingParams = STANDARD_BOOSTING,
    test_share: float = HOLDOUT_FRACTION,
    validation_share: float = HOLDOUT_FRACTION,
) -> TrainingResult:
    """Mix the current version with newly labeled live rows, retrain on the saved set, and save a candidate model."""
    mixed = prepare_training_set(
        spark,
        store_dir,
        live_path,
        export_path,
        mixed_dir,
        reference_ratio=reference_ratio,
    )
    run = _RunConfig(RETRAINING, mixed.name, params, test_share, validation_share)
    return run.train(
        mixed.rows,
        ["mixed_id", "origin", "source_id"],
        ModelRegistry(spark, model_dir),
        CANDIDATE,
    )


@dataclass(frozen=True)
class _RunConfig:
    """Configuration for a training run. ``validation_share`` is a fraction of the rows left after the test split."""

    experiment: str
    version: str
    params: BoostingParams
    test_share: float
    validation_share: float
    started_at: datetime = field(default_factory=utc_now)

    def train(
        self, rows: DataFrame, ids: Sequence[str], registry: ModelRegistry, slot: str
    ) -> TrainingResult:
        """Train a model and save it to ``slot``, recording the run whether it succeeds or fails.

        The first column in ``ids`` must be a unique bigint key; the others are passed through.
        """
        try:
            with job_defaults(rows.sparkSession):
                result = self._fit(rows, ids, registry)
        except Exception as error:
            registry.record_failure(
                error, self.experiment, self.started_at, self._settings()
            )
            raise
        registry.save(result.bundle, slot)
        return result

    def _settings(self) -> dict[str, object]:
        split_fractions = {
            "test_share": self.test_share,
            "validation_share": self.validation_share,
        }
        return asdict(self.params) | split_fractions | {"version": self.version}

    def _fit(
        self, rows: DataFrame, ids: Sequence[str], registry: ModelRegistry
    ) -> TrainingResult:
        spark = rows.sparkSession
        oversample = self.experiment == RETRAINING
        features, stats = self._split_with_features(rows, ids)
        sizes = features.selectExpr(
            *[f"count_if(split_name = '{name}') AS {name}_size" for name in SPLITS]
        ).first()
        if sizes.train_size == 0:
            raise TrainingError(
                f"There are no labeled rows to train on in {self.version}"
            )

        train = features.filter("split_name = 'train'").selectExpr(
            f"{ids[0]} AS row_key", "is_fraud", *FEATURES
        )
        train, synthetic_count = (
            _oversample(train, self.params.seed) if oversample else (train, 0)
        )
        fraud_weight = 1.0 if oversample else _fraud_weight(train)
        train_count = sizes.train_size + synthetic_count
        model = fit_trees(train, FEATURES, train_count, fraud_weight, self.params)
        metadata = {
            "version": self.version,
            "trained_at": utc_now().isoformat(),
            "oversampled": str(oversample).lower(),
        }
        untuned = ModelBundle(
            export_trees(spark, model, FEATURES),
            DEFAULT_THRESHOLD,
            FEATURES,
            stats,
            notes=metadata,
        )
        bundle, scored, class_report = _tune_and_test(untuned, features, ids)

        run_stats = {
            "fraud_weight": fraud_weight,
            "synthetic_rows": synthetic_count,
            **sizes.asDict(),
        }
        run_stats["partitions"] = get_fit_partition_count(train_count)
        run_stats["duration_seconds"] = (utc_now() - self.started_at).total_seconds()
        run_id = registry.record_run(
            bundle,
            self.experiment,
            self.started_at,
            self._settings() | metadata | run_stats,
        )
        write_json(
            spark,
            f"{registry.root}/reports/{run_id}.json",
            [row.asDict() for row in class_report],
        )
        log.info(
            "Run %s on %s: threshold %.4f, %s",
            run_id,
            self.version,
            bundle.threshold,
            bundle.metrics,
        )
        return TrainingResult(run_id, bundle, scored, class_report, synthetic_count)

    def _split_with_features(
        self, rows: DataFrame, ids: Sequence[str]
    ) -> tuple[DataFrame, AmountStats]:
        """Assign stratified splits and build the model features.

        Time gaps are computed across all splits to match production traffic. Mixed training sets already have them.
        """
        splits = stratified_split(
            rows, ids[0], self.test_share, self.validation_share, self.params.seed
        )
        stats = summarize_amounts(splits.filter("split_name = 'train'")).stats
        with_gaps = (
            splits
            if "time_diff" in splits.columns
            else with_time_gaps(splits, time_sort_keys(ids[0]))
        )
        return (
            materialize(
                model_inputs(
                    with_amount_features(with_gaps, stats),
                    *ids,
                    "is_fraud",
                    "split_name",
                )
            ),
            stats,
        )


def _fraud_weight(train: DataFrame) -> float:
    normal_count, fraud_count = train.selectExpr(*class_counts()).first()
    if not (normal_count and fraud_count):
        raise TrainingError(
            f"Training needs both classes, but the train rows are {normal_count} normal and {fraud_count} fraud"
        )
    return normal_count / fraud_count


def _oversample(train: DataFrame, seed: int) -> tuple[DataFrame, int]:
    minority = find_minority_class(train, "row_key")
    if minority.eligible < 2:
        raise TrainingError(
            f"Oversampling needs two complete minority rows in train, but there are {minority.eligible}"
        )
    return (
        union_by_name(
            [train, to_training_rows(generate_smote_samples(minority, seed=seed))]
        ),
        minority.shortfall,
    )


def _tune_and_test(
    untuned: ModelBundle, features: DataFrame, ids: Sequence[str]
) -> tuple[ModelBundle, DataFrame, list[Row]]:
    scored = with_probability(features, untuned, "probability").select(
        *ids, "is_fraud", "split_name", "probability"
    )
    scored = materialize(scored).withColumn("actual_label", col("is_fraud"))
    curves = precision_recall_curve(
        scored.filter("split_name != 'train'"), ["split_name"]
    )
    holdout_metrics = {
        row.split_name: row.asDict()
        for row in summarize_curve(curves, ["split_name"]).collect()
    }
    validation_metrics = holdout_metrics.get("validation", {})
    test_metrics = holdout_metrics.get("test", {})

    threshold = validation_metrics.get("threshold", DEFAULT_THRESHOLD)
    scored = scored.withColumn(
        "prediction", expr(predict_label("probability", threshold, inclusive=False))
    )
    class_report = classification_report(scored.filter("split_name = 'test'")).collect()
    metrics = {
        "AUPRC": test_metrics.get("auprc", 0.0),
        "F1": next(row.f1_score for row in class_report if row.report_row == "1"),
        "validation_F1": validation_metrics.get("f1_score", 0.0),
    }
    return (
        replace(untuned, threshold=threshold, metrics=metrics),
        scored.drop("actual_label"),
        class_report,
    )
