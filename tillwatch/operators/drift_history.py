"""Point-in-time data drift results as of the end of each past day, without rescanning the data for each day.

A row's components do not change between days, so their counts are cumulative. The engineered features depend on which
other rows had arrived. Those are pre-aggregated into value counts, and only the counts are exploded across later days.
Days are numbered from 1 in group_no.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate, batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, broadcast, col, expr, lit, to_date

from tillwatch.functions.numbers import literal_array
from tillwatch.functions.search import with_count_below
from tillwatch.operators.cells import MAX_GROUPS
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.drift import DriftDataset, drift_verdict
from tillwatch.operators.features import (
    AMOUNT_LEVELS,
    AmountStats,
    with_amount_features,
    with_gaps_to,
    with_time_gaps,
)
from tillwatch.operators.frames import (
    aggregate,
    restore_column_names,
    union_by_name,
    unpivot_columns,
)
from tillwatch.operators.ks import ks_by_group, ks_from_counts
from tillwatch.operators.ordering import RangePartitionedOrder
from tillwatch.operators.psi import psi_by_group
from tillwatch.operators.quantiles import grouped_quantiles
from tillwatch.schemas import AMOUNT_FEATURES, COMPONENTS, KEY_COLUMNS, TIME_FEATURES
from tillwatch.session import materialize, run_concurrently, stored

_ENGINEERED_FEATURES = (*AMOUNT_FEATURES, *TIME_FEATURES)


def drift_by_day(reference: DriftDataset, staged: DataFrame) -> DataFrame:
    """Return one drift result per day with staged rows. Each batch of about two weeks takes only a few passes."""
    staged = staged.withColumn("staged_on", to_date("staged_at"))
    daily_counts = sorted(staged.groupBy("staged_on").count().collect())
    rows_by_day = list(
        zip(
            (day for day, _ in daily_counts),
            accumulate(count for _, count in daily_counts),
        )
    )
    day_batches = [dict(batch) for batch in batched(rows_by_day, MAX_GROUPS - 1)] or [
        {}
    ]
    return union_by_name(
        _compute_drift_for_days(reference, staged, batch) for batch in day_batches
    )


def _compute_drift_for_days(
    reference: DriftDataset, staged: DataFrame, rows_by_day: Mapping[date, int]
) -> DataFrame:
    last_day = len(rows_by_day)
    days = literal_array(rows_by_day, "date")
    rows = max(rows_by_day.values(), default=0)
    snapshot = staged.filter(col("staged_on") <= array_max(days))
    snapshot = with_count_below(
        snapshot, "days_missed", col("staged_on"), days, last_day
    )
    snapshot = snapshot.withColumn("first_day", col("days_missed") + 1)

    def compare_components() -> DataFrame:
        total_rows = rows + reference.count
        return ks_by_group(
            reference.inputs,
            snapshot,
            COMPONENTS,
            "first_day",
            last_day,
            cumulative=True,
            rows=total_rows,
        )

    def compare_engineered_features() -> DataFrame:
        baseline = union_by_name(
            [reference.inputs.select(*AMOUNT_FEATURES), reference.derived]
        ).withColumn("first_day", lit(1))
        current = run_concurrently(
            staged.sparkSession,
            lambda: _compute_daily_amounts(snapshot, last_day),
            lambda: _compute_daily_gaps(snapshot, last_day, rows),
        )
        datasets = {
            False: _compute_daily_counts(baseline, last_day, *_ENGINEERED_FEATURES),
            True: union_by_name(current),
        }
        combined = union_by_name(
            df.withColumn("is_current", lit(is_current))
            for is_current, df in datasets.items()
        )
        counts = stored(
            unpivot_columns(
                combined, _ENGINEERED_FEATURES, ["group_no", "is_current", "copies"]
            ).filter("x IS NOT NULL")
        )
        return restore_column_names(
            ks_from_counts(counts, ["group_no", "column_no"]), _ENGINEERED_FEATURES
        )

    def compute_psi() -> DataFrame:
        daily = _explode_days(snapshot, last_day)
        return materialize(
            psi_by_group(
                reference.inputs, daily, KEY_COLUMNS, ["group_no"], ["staging_id"]
            )
        )

    *ks_results, psi = run_concurrently(
        staged.sparkSession,
        compare_engineered_features,
        compare_components,
        compute_psi,
    )
    day_index = col("group_no") - 1
    day_columns = {
        "check_day": days[day_index],
        "current_rows": literal_array(rows_by_day.values(), "bigint")[day_index],
    }
    return (
        drift_verdict(union_by_name(ks_results), psi, ["group_no"])
        .withColumns(day_columns)
        .drop("group_no")
    )


def _explode_days(rows: DataFrame, last_day: int | str) -> DataFrame:
    return rows.withColumn(
        "group_no", expr(f"explode(sequence(first_day, {last_day}))")
    )


def _compute_daily_counts(rows: DataFrame, last_day: int, *columns: str) -> DataFrame:
    return _explode_days(
        aggregate(rows, ["first_day", *columns], "count(*) AS copies"), last_day
    )


def _compute_daily_amounts(snapshot: DataFrame, last_day: int) -> DataFrame:
    """Count the amounts as of each day and derive their features from that day's statistics (one row per day)."""
    amounts = stored(
        _compute_daily_counts(
            nullify_non_finite(snapshot, "amount"), last_day, "amount"
        )
    )
    means = aggregate(
        amounts.dropna(), ["group_no"], "sum(amount * copies) / sum(copies) AS mean_amt"
    )
    stats = means.join(
        grouped_quantiles(
            amounts, "amount", ["group_no"], AMOUNT_LEVELS, weight="copies"
        ),
        "group_no",
    )
    return with_amount_features(
        amounts.join(broadcast(stats), "group_no", "left"), AmountStats._fields
    )


def _compute_daily_gaps(snapshot: DataFrame, last_day: int, rows: int) -> DataFrame:
    """Count the time gaps as of each day.

    The gap between two adjacent rows in staging order applies from the day both have arrived. Until then, the row after
    a run of late-arriving rows takes its gap from the row before that run. Only these boundary rows are sorted again.
    """
    projected = nullify_non_finite(snapshot.select("staging_id", "time_s", "first_day"))
    ordering = RangePartitionedOrder(
        projected, ["staging_id"], carry=["time_s", "first_day"], rows=rows
    )
    lag_columns = {
        "time_before": ordering.previous("time_s"),
        "day_before": ordering.previous("first_day"),
    }
    adjacent_pairs = stored(ordering.distribute().withColumns(lag_columns))
    both_arrived_day = "greatest(first_day, day_before)"
    final_gaps = with_gaps_to(adjacent_pairs, "time_before").withColumn(
        "first_day", expr(both_arrived_day)
    )
    boundary_rows = adjacent_pairs.filter("first_day != day_before").selectExpr(
        "staging_id",
        "first_day < day_before AS after_hole",
        "IF(first_day < day_before, time_s, time_before) AS time_s",
        "least(first_day, day_before) AS first_day",
        f"{both_arrived_day} - 1 AS last_day",
    )
    interim_gaps = with_time_gaps(
        _explode_days(boundary_rows, "last_day"), ["staging_id"], ["group_no"]
    ).filter("after_hole")
    return union_by_name(
        [
            _compute_daily_counts(final_gaps, last_day, *TIME_FEATURES),
            interim_gaps.withColumn("copies", lit(1)),
        ]
    )
