"""Exact quantiles using selection, and approximate quantiles using sketches.

Spark's ``percentile`` collects all distinct values of a group in one task. The exact methods here
compute counts first and then inspect only the few values near the target ranks.
"""

from collections.abc import Mapping, Sequence
from math import ceil, floor, isqrt, sqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, spark_partition_id

from tillwatch.functions.numbers import literal, literal_array
from tillwatch.operators.frames import aggregate
from tillwatch.operators.ordering import running_counts
from tillwatch.session import materialize, parallelism

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

MAX_GATHERED_VALUES = 500_000
_MIN_SAMPLE = 1000
_MAX_LANES = 256


def values_at_ranks(
    df: DataFrame, value_expr: str, count: int, ranks: Sequence[int]
) -> dict[int, float]:
    """Return the values at the given 0-based ranks among the ``count`` non-null values of a numeric expression.

    Uses Floyd-Rivest selection. A sample gives lower and upper bounds for each rank, and one pass counts the
    values on either side of the bounds. If the range between them is small, the same pass sorts it; otherwise
    the search recurses into it. If a rank falls outside its bounds, the search recurses into the outer range,
    so the result is exact regardless of the sample.
    """
    if not ranks:
        return {}
    values = df.selectExpr(f"{value_expr} AS x").filter("x IS NOT NULL")
    sample_size = min(max(_MIN_SAMPLE, count ** (2 / 3)), MAX_GATHERED_VALUES)
    margin = 2 / sqrt(sample_size)
    sample = np.sort(
        values.sample(min(1.0, sample_size / count), seed=count)
        .toArrow()["x"]
        .to_numpy()
    )
    if len(sample) == count:
        return {rank: sample[rank].item() for rank in ranks}
    levels = {rank: rank / count + np.array([-margin, margin]) for rank in ranks}
    bounds = {
        rank: sample.take((ends * len(sample)).astype(int), mode="clip").tolist()
        for rank, ends in levels.items()
    }
    can_collect = 2 * margin * count <= MAX_GATHERED_VALUES

    agg_exprs = []
    for rank, (low, high) in bounds.items():
        sorted_range = f"sort_array(collect_list(IF(x > {literal(low)} AND x < {literal(high)}, x, NULL)))"
        rank_value = (
            f"get({sorted_range}, int({rank} - count_if(x <= {literal(low)})))"
            if can_collect
            else "NULL"
        )
        bound_counts = ", ".join(
            f"count_if(x {op} {literal(bound)})"
            for bound in (low, high)
            for op in ("<", "<=")
        )
        agg_exprs.append(f"struct({bound_counts}, {rank_value})")

    values_by_rank, pending_ranges = {}, {}
    for (rank, (low, high)), stats in zip(
        bounds.items(), values.selectExpr(*agg_exprs).first()
    ):
        count_lt_low, count_le_low, count_lt_high, count_le_high, rank_value = stats
        if rank < count_lt_low:
            pending_ranges.setdefault(
                (f"x < {literal(low)}", 0, count_lt_low), []
            ).append(rank)
        elif rank >= count_le_high:
            pending_ranges.setdefault(
                (f"x > {literal(high)}", count_le_high, count), []
            ).append(rank)
        elif rank < count_le_low or rank >= count_lt_high:
            values_by_rank[rank] = low if rank < count_le_low else high
        elif can_collect:
            values_by_rank[rank] = rank_value
        else:
            between = f"x > {literal(low)} AND x < {literal(high)}"
            pending_ranges.setdefault(
                (between, count_le_low, count_lt_high), []
            ).append(rank)
    for (condition, start, stop), target_ranks in pending_ranges.items():
        range_df = materialize(values.filter(condition))
        range_values = values_at_ranks(
            range_df, "x", stop - start, [rank - start for rank in target_ranks]
        )
        values_by_rank |= {
            rank + start: rank_value for rank, rank_value in range_values.items()
        }
    return values_by_rank


def exact_quantiles(
    df: DataFrame, value_expr: str, count: int, levels: Sequence[float]
) -> list[float | None]:
    """Return linearly interpolated quantiles of the ``count`` non-null values of an expression."""
    if count == 0:
        return [None] * len(levels)
    positions = [level * (count - 1) for level in levels]
    by_rank = values_at_ranks(
        df,
        value_expr,
        count,
        sorted({fn(p) for p in positions for fn in (floor, ceil)}),
    )
    return [
        by_rank[floor(p)] + (by_rank[ceil(p)] - by_rank[floor(p)]) * (p - floor(p))
        for p in positions
    ]


def grouped_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    levels: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute exact interpolated quantiles for any number of groups of any size, one column per named level.

    Each row is counted ``weight`` times. Groups without a non-null value are omitted.
    """
    positions = {
        name: f"({literal(level)} * (n_total - 1))" for name, level in levels.items()
    }

    def contains_rank(round_fn: str, position: str) -> str:
        return f"{round_fn}({position}) BETWEEN n_upto - n AND n_upto - 1"

    def interpolate(position: str) -> str:
        low, high = (
            f"max(IF({contains_rank(fn, position)}, {value_col}, NULL))"
            for fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    is_target = expr(
        " OR ".join(
            contains_rank(fn, p) for p in positions.values() for fn in ("floor", "ceil")
        )
    )
    values = df.filter(f"{value_col} IS NOT NULL")
    counts = running_counts(
        values, value_col, {"n": "true"}, group_cols, lambda _: is_target, weight=weight
    )
    return aggregate(
        counts.filter(is_target),
        group_cols,
        *[f"{interpolate(p)} AS {name}" for name, p in positions.items()],
    )


def sketch_points(
    values: DataFrame, group_cols: Sequence[str], rank_error: float, *agg_exprs: str
) -> DataFrame:
    """Summarize each group's non-null ``x`` values as a bounded set of points with columns ``x`` and ``weight``.

    The weighted CDF of the points is within ``rank_error`` of the exact CDF. Each input partition builds its own
    sketch. Partitions are assigned to buckets, and each bucket merges its sketches into a quantile grid, so no
    single task merges the sketches of the whole table. Each point also includes its bucket's count ``n``, the
    bucket's ``agg_exprs`` results, and ``point_no``, which is 0 for exactly one point per bucket.
    """
    grid_size = ceil(2 / rank_error)
    levels = literal_array(
        [step / grid_size for step in range(1, grid_size + 1)], "double"
    )
    bucket_id = spark_partition_id() % min(
        isqrt(parallelism(values.sparkSession)), _MAX_LANES
    )
    buckets = (
        values.filter("x IS NOT NULL")
        .withColumn("lane", bucket_id)
        .groupBy(*group_cols, "lane")
    )
    grid = percentile_approx("x", levels, 2 * grid_size).alias("grid")
    grids = buckets.agg(grid, F.count("*").alias("n"), *map(expr, agg_exprs))
    return grids.selectExpr(
        "* EXCEPT (lane, grid)",
        "posexplode(grid) AS (point_no, x)",
        f"n / {grid_size} AS weight",
    )


def sketched_profile(
    values: DataFrame, group_col: str, levels: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Profile each non-empty group in one pass: exact n, mean, sample stddev, min, max, and approximate quantiles."""
    agg_exprs = (
        "avg(x) AS mean",
        "var_pop(x) AS variance",
        "min(x) AS least",
        "max(x) AS greatest",
    )
    group_window = Window.partitionBy(group_col)
    points = sketch_points(values, [group_col], rank_error, *agg_exprs).withColumn(
        "n", expr("IF(point_no = 0, n, 0)")
    )
    pooled_stats = {
        "share": F.sum("weight").over(group_window.orderBy("x"))
        / F.sum("n").over(group_window),
        "pooled_mean": F.sum(expr("n * mean")).over(group_window)
        / F.sum("n").over(group_window),
    }
    return aggregate(
        points.withColumns(pooled_stats),
        [group_col],
        "sum(n) AS n",
        "max(pooled_mean) AS mean_value",
        "sqrt(try_divide(sum(n * (variance + pow(mean - pooled_mean, 2))), sum(n) - 1)) AS std_value",
        "min(least) AS min_value",
        "max(greatest) AS max_value",
        *[
            f"coalesce(min(IF(share >= {literal(level)}, x, NULL)), max(x)) AS {name}"
            for name, level in levels.items()
        ],
    )
