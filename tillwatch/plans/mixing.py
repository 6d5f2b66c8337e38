"""Build a training set from a stored version and live predictions that have since been labeled."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.classification import class_counts
from tillwatch.functions.times import make_timestamped_name, utc_now
from tillwatch.operators.labels import build_label_lookup
from tillwatch.operators.mixing import (
    REFERENCE_RATIO,
    validate_reference_ratio,
    mix_training_set,
)
from tillwatch.operators.sampling import to_exact_fraction
from tillwatch.schemas import COMPONENTS
from tillwatch.session import job_defaults
from tillwatch.sources.files import Document, find_missing_columns, write_json
from tillwatch.sources.live import read_live
from tillwatch.sources.tables import read_export
from tillwatch.sources.versions import VersionStore


@dataclass(frozen=True)
class MixedTrainingSet:
    """The name, rows and statistics of a saved training set."""

    name: str
    rows: DataFrame
    statistics: Document


def prepare_training_set(
    spark: SparkSession,
    store_dir: str,
    live_path: str,
    export_path: str,
    output_dir: str,
    version: str | None = None,
    reference_ratio: float = REFERENCE_RATIO,
) -> MixedTrainingSet:
    """Label the live rows, mix them with a version (default: current), and write the result and its statistics."""
    validate_reference_ratio(reference_ratio)
    store = VersionStore(spark, store_dir)
    version = store.current_version if version is None else version
    live = read_live(spark, live_path).drop(
        *find_missing_columns(spark, live_path, COMPONENTS)
    )
    mixed = mix_training_set(
        store.load(version),
        live,
        build_label_lookup(read_export(spark, export_path)),
        reference_ratio,
    )

    name = make_timestamped_name()
    path = f"{output_dir}/mixed_train_{name}.parquet"
    with job_defaults(spark):
        mixed.write.parquet(path)
    stored = spark.read.schema(mixed.schema).parquet(path)
    statistics = {
        "version": name,
        "reference_version": version,
        **stored.selectExpr("count(*) AS total_records", *class_counts())
        .first()
        .asDict(),
        "ref_ratio": reference_ratio,
        "live_ratio": float(1 - to_exact_fraction(reference_ratio)),
        "created_at": utc_now().isoformat(),
    }
    write_json(spark, f"{output_dir}/stats_{name}.json", statistics)
    return MixedTrainingSet(name, stored, statistics)
