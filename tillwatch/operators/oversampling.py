"""Class balancing by synthetic minority oversampling (SMOTE, Chawla et al. 2002)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillwatch.functions.classification import class_counts
from tillwatch.functions.numbers import DEFAULT_SEED, draw, is_finite, seeded_uniform
from tillwatch.functions.vectors import to_double_array
from tillwatch.operators.neighbors import NEIGHBORS, exact_neighbors
from tillwatch.operators.ordering import with_rank
from tillwatch.schemas import FEATURES
from tillwatch.session import materialize, parallelism

# A pair holds two vectors of 34 doubles, so this many take about 30 MB.
MAX_BROADCAST_PAIRS = 50_000
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MinorityClass:
    """The minority class to oversample.

    ``shortfall`` is the number of rows needed to balance the classes. ``points`` holds the rows whose
    features are all non-null and finite, and ``eligible`` is their count.
    """

    label: int
    shortfall: int
    eligible: int
    points: DataFrame


def to_feature_vectors(features_df: DataFrame, row_id: str) -> DataFrame:
    """Build (id, vector) rows for the neighbor search, dropping rows with null or non-finite features."""
    points = features_df.selectExpr(
        f"{row_id} AS id", f"{to_double_array(FEATURES)} AS vector"
    )
    return materialize(
        points.filter(f"forall(vector, x -> coalesce({is_finite('x')}, false))")
    )


def find_minority_class(features_df: DataFrame, row_id: str) -> MinorityClass:
    """Return the class with fewer rows, or the fraud class on a tie."""
    normal_count, fraud_count = features_df.selectExpr(*class_counts()).first()
    label = int(fraud_count <= normal_count)
    points = to_feature_vectors(features_df.filter(f"is_fraud = {label}"), row_id)
    return MinorityClass(label, abs(normal_count - fraud_count), points.count(), points)


def generate_smote_samples(
    minority: MinorityClass, k: int = NEIGHBORS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``minority.shortfall`` rows by randomly interpolating between eligible rows and their neighbors.

    The result is empty with fewer than two eligible rows. Each random draw is determined by sample_no and the seed.
    """
    num_samples = minority.shortfall if minority.eligible > 1 else 0
    num_neighbors = max(1, min(k, minority.eligible - 1))
    base_points = with_rank(minority.points, ["id"], "base_no", rows=minority.eligible)
    neighbor_points = minority.points.selectExpr(
        "id AS neighbor_id", "vector AS neighbor"
    )
    pairs = (
        exact_neighbors(minority.points, k, seed)
        .join(neighbor_points, "neighbor_id")
        .join(base_points, "id")
    )

    spark = minority.points.sparkSession
    num_partitions = max(parallelism(spark), num_samples // _ROWS_PER_TASK)
    samples = spark.range(1, num_samples + 1, numPartitions=num_partitions).selectExpr(
        "id AS sample_no",
        f"pmod({draw('id', seed, 'base')}, {max(minority.eligible, 1)}) + 1 AS base_no",
        f"int(pmod({draw('id', seed, 'neighbor')}, {num_neighbors})) + 1 AS neighbor_rank",
        f"{seeded_uniform('id', seed, 'gap')} AS gap",
    )
    # Broadcast a small pair table to avoid hot join keys. A large one distributes the samples evenly.
    if minority.eligible * num_neighbors <= MAX_BROADCAST_PAIRS:
        pairs = broadcast(materialize(pairs))
    else:
        # Spark would otherwise size the join's partitions by the pair table, which is far smaller than the output.
        pairs = pairs.repartition(num_partitions, "base_no", "neighbor_rank")
    return samples.join(pairs, ["base_no", "neighbor_rank"]).selectExpr(
        "sample_no",
        "id AS base_id",
        "neighbor_id",
        "gap",
        "zip_with(vector, neighbor, (base, other) -> base + gap * (other - base)) AS features",
        f"{minority.label} AS is_fraud",
    )


def to_training_rows(samples: DataFrame) -> DataFrame:
    """Expand the synthetic samples' feature arrays into one column per feature."""
    return samples.selectExpr(
        "is_fraud",
        *[f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)],
    )
