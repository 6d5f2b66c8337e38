"""Model storage and training run tracking.

::

    <root>/deployed/, <root>/candidate/   the serving model and the candidate for promotion
    <root>/artifacts/<run_id>/            the model artifact for each run
    <root>/runs/                          one row per run

A bundle is stored as a single Parquet row, so loading it executes no pickled code. Saved bundles are immutable:
each save atomically adds a numbered revision, and readers use the latest one.
"""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.operators.features import AmountStats
from tillwatch.operators.runs import FAILED, FINISHED, select_serving_models
from tillwatch.operators.scoring import ModelBundle, TreeNode
from tillwatch.schemas import MODEL_BUNDLES, MODEL_RUNS
from tillwatch.sources.files import (
    Document,
    list_names,
    write_parquet_if_absent,
    read_folder,
)

log = logging.getLogger(__name__)

DEPLOYED = "deployed"
CANDIDATE = "candidate"
DEFAULT_SERVICE = "scorer-main"

_BUNDLES_WITH_NOTES = f"{MODEL_BUNDLES}, notes map<string, string>"
_REVISION = "revision-"


class ModelNotFoundError(FileNotFoundError):
    """Raised when a required model does not exist."""


def load_bundle(spark: SparkSession, path: str, name: str = DEPLOYED) -> ModelBundle:
    """Load the named bundle from the table at ``path``."""
    revision = _get_latest_revision(spark, path)
    bundles_df = read_folder(
        spark, _revision_path(path, revision) if revision else path, _BUNDLES_WITH_NOTES
    )
    row = bundles_df.where(col("bundle") == name).first()
    if row is None:
        raise ModelNotFoundError(f"No model bundle '{name}' at {path}")
    return row_to_bundle(row)


def load_serving_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the serving model from a bundle table or registry at ``path``. For a registry, prefer its best run."""
    registry = ModelRegistry(spark, path)
    if {"runs", DEPLOYED} & set(list_names(spark, path)):
        return registry.load_for_serving()[1]
    return load_bundle(spark, path)


def row_to_bundle(row: Row) -> ModelBundle:
    """Convert a stored bundle or run artifact row to a ModelBundle."""
    return ModelBundle(
        nodes=tuple(TreeNode(*node) for node in row.nodes),
        threshold=row.threshold,
        features=tuple(row.features),
        reference_stats=AmountStats(*row.reference_stats),
        metrics={
            metric: value
            for metric, value in (row.metrics or {}).items()
            if value is not None
        },
        notes=row.asDict().get("notes") or {},
    )


def save_bundle(
    spark: SparkSession, bundle: ModelBundle, path: str, name: str = DEPLOYED
) -> None:
    """Save the bundle as a new revision at ``path``. If the write fails, the previous revision stays current."""
    row = {
        "bundle": name,
        "threshold": bundle.threshold,
        "features": list(bundle.features),
        "metrics": bundle.metrics,
        "reference_stats": bundle.reference_stats._asdict(),
        "nodes": [node._asdict() for node in bundle.nodes],
        "notes": bundle.notes,
    }
    revision_path = _revision_path(path, _get_latest_revision(spark, path) + 1)
    write_parquet_if_absent(
        spark, _one_row(spark, row, _BUNDLES_WITH_NOTES).write, revision_path
    )


class ModelRegistry:
    """Registry of models and training runs for a single service."""

    def __init__(self, spark: SparkSession, root: str, service: str = DEFAULT_SERVICE):
        self.spark = spark
        self.root = root
        self.service = service
        self.runs_path = f"{root}/runs"

    def path(self, slot: str) -> str:
        """Return the path of the DEPLOYED or CANDIDATE slot."""
        return f"{self.root}/{slot}"

    def save(self, bundle: ModelBundle, slot: str) -> None:
        """Save a bundle to the given slot."""
        save_bundle(self.spark, bundle, self.path(slot), slot)

    def load(self, slot: str = DEPLOYED) -> ModelBundle:
        """Load the bundle from the given slot."""
        return load_bundle(self.spark, self.path(slot), slot)

    def record_run(
        self,
        bundle: ModelBundle,
        experiment: str,
        started_at: datetime,
        params: Mapping[str, object],
    ) -> str:
        """Save the bundle as a run artifact, append the run record and return the run ID."""
        run_id = uuid.uuid4().hex
        artifact_uri = f"{self.root}/artifacts/{run_id}"
        save_bundle(self.spark, bundle, artifact_uri, run_id)
        run_params = {
            **params,
            "threshold": bundle.threshold,
            **bundle.reference_stats._asdict(),
        }
        outcome = {
            "run_id": run_id,
            "run_status": FINISHED,
            "metrics": bundle.metrics,
            "artifact_uri": artifact_uri,
        }
        self._append_run(outcome, experiment, started_at, run_params)
        return run_id

    def record_failure(
        self,
        error: Exception,
        experiment: str,
        started_at: datetime,
        params: Mapping[str, object],
    ) -> None:
        """Record a failed run, storing the error in its parameters."""
        outcome = {"run_id": uuid.uuid4().hex, "run_status": FAILED}
        self._append_run(outcome, experiment, started_at, {**params, "error": error})

    def runs(self) -> DataFrame:
        """Return the run records for this service."""
        return read_folder(self.spark, self.runs_path, MODEL_RUNS).where(
            col("service") == self.service
        )

    def load_for_serving(self) -> tuple[str, ModelBundle]:
        """Return ('run', bundle) for the best finished run, or ('local', deployed bundle) if that is unavailable."""
        best = (
            select_serving_models(self.runs(), local_threshold=None)
            .where("model_source = 'run'")
            .first()
        )
        if best:
            try:
                bundle = load_bundle(self.spark, best.artifact_uri, best.run_id)
                return "run", replace(bundle, threshold=best.threshold)
            except Exception:
                log.warning(
                    "The model of run %s is out of reach; using the deployed one",
                    best.run_id,
                    exc_info=True,
                )
        return "local", self.load(DEPLOYED)

    def _append_run(
        self, outcome: Document, experiment: str, started_at: datetime, params: Mapping
    ) -> None:
        record = outcome | {
            "service": self.service,
            "experiment": experiment,
            "started_at": started_at,
        }
        record["params"] = {name: str(value) for name, value in params.items()}
        _one_row(self.spark, record, MODEL_RUNS).write.mode("append").parquet(
            self.runs_path
        )


def _get_latest_revision(spark: SparkSession, path: str) -> int:
    names = (name for name in list_names(spark, path) if name.startswith(_REVISION))
    return max((int(name.removeprefix(_REVISION)) for name in names), default=0)


def _revision_path(path: str, revision: int) -> str:
    return f"{path}/{_REVISION}{revision:06d}"


def _one_row(spark: SparkSession, row: Document, schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([row], to_arrow_schema(spark_schema)), spark_schema
    )
