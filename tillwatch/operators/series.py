"""Time series operations on scraped metrics: latest gauge values, counter totals and trailing rates.

Null and non-finite samples are ignored throughout. Samples with the same series and timestamp are
deduplicated by keeping the maximum value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, lit

from tillwatch.functions.numbers import is_finite, literal
from tillwatch.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    to_micros,
    window_end,
)
from tillwatch.operators.frames import aggregate

PREDICTIONS_COUNTER = "fraud_predictions_total"
LATENCY_HISTOGRAM = "inference_latency_seconds"
RATE_SECONDS = 300

# Dashboard colors per gauge: (base color, {inclusive lower threshold: color}).
GAUGE_COLORS = {
    "data_drift_score": ("green", {0.05: "yellow", 0.1: "red"}),
    "concept_drift_score": ("green", {0.1: "red"}),
    "model_f1_score": ("green", {}),
    "model_precision": ("green", {0.001: "yellow", 0.01: "red"}),
    "model_recall": ("red", {0.5: "yellow", 0.8: "green"}),
    "drift_alert_triggered": ("green", {1.0: "red"}),
    "training_data_count": (None, {}),
}

_LOOKBACKS_PER_BLOCK = 12


def filter_finite_samples(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Keep the finite samples of the given metrics."""
    return samples.filter(col("metric").isin(*metrics)).filter(
        is_finite("sample_value")
    )


def to_metric_samples(
    readings: DataFrame, series: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot rows with service and sampled_at into metric samples, using the service as the instance.

    Each series is a tuple of (metric name, labels SQL, value SQL). Null values are dropped.
    """
    structs = ", ".join(
        f"struct('{metric}' AS metric, CAST({labels} AS map<string, string>) AS metric_labels,"
        f" double({value}) AS sample_value)"
        for metric, labels, value in series
    )
    samples = readings.selectExpr(
        "sampled_at", "service", "service AS instance", f"inline(array({structs}))"
    )
    return samples.filter("sample_value IS NOT NULL")


def aligned_series(
    samples: DataFrame, metrics: Sequence[str], series: Mapping[str, str]
) -> DataFrame:
    """Pivot to one column per named condition in ``series``, by instance and timestamp, dropping incomplete rows."""
    columns = [
        f"max(IF({condition}, sample_value, NULL)) AS {name}"
        for name, condition in series.items()
    ]
    return aggregate(
        filter_finite_samples(samples, metrics), ["instance", "sampled_at"], *columns
    ).dropna(subset=list(series))


def latest_gauges(samples: DataFrame, group_col: str) -> DataFrame:
    """Return each gauge's latest sample per ``group_col`` ('service' or 'instance'), regardless of arrival order.

    Ties are broken by the largest value, then the smallest instance. Also supports streaming DataFrames.
    """
    newest_first = f"-{to_micros('sampled_at')}, -sample_value, instance, sampled_at, sample_value AS gauge_value"
    gauges = filter_finite_samples(samples, list(GAUGE_COLORS))
    latest = aggregate(
        gauges, [group_col, "metric"], f"min(struct({newest_first})) AS latest"
    )
    fields = [
        name for name in ("sampled_at", "gauge_value", "instance") if name != group_col
    ]
    return latest.select(group_col, "metric", *[f"latest.{name}" for name in fields])


def with_color(gauges: DataFrame) -> DataFrame:
    """Add the dashboard color of each gauge_value."""
    cases = []
    for metric, (base_color, thresholds) in GAUGE_COLORS.items():
        for threshold, color in reversed(thresholds.items()):
            cases.append(
                f"WHEN metric = '{metric}' AND gauge_value >= {literal(threshold)} THEN '{color}'"
            )
        if base_color:
            cases.append(f"WHEN metric = '{metric}' THEN '{base_color}'")
    return gauges.withColumn("color", expr(f"CASE {' '.join(cases)} END"))


def prediction_totals(samples: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Sum each instance's latest counter value per service, tumbling window and predicted class."""
    counters = filter_finite_samples(samples, [PREDICTIONS_COUNTER]).selectExpr(
        "*",
        "metric_labels['prediction'] AS prediction",
        f"{window_end('sampled_at', step_seconds)} AS eval_at",
    )
    group_cols = ["service", "eval_at", "prediction"]
    last_value = "max(struct(sampled_at, sample_value)).sample_value AS last_value"
    per_instance = aggregate(
        counters.filter("prediction IS NOT NULL"), [*group_cols, "instance"], last_value
    )
    return aggregate(
        per_instance, group_cols, "sum(last_value) AS total", "count(*) AS series_count"
    )


def with_time_blocks(df: DataFrame, time_col: str, lookback_seconds: int) -> DataFrame:
    """Assign rows to overlapping time blocks, so a fixed lookback window does not put a whole series in one task.

    Adds _micros, _block and _own. Rows near the end of a block are replicated into the next with _own set to false.
    """
    lookback = lookback_seconds * MICROS_PER_SECOND
    first_block, last_block = (
        floor_div(ts, lookback * _LOOKBACKS_PER_BLOCK)
        for ts in ("_micros", f"_micros + {lookback}")
    )
    micros_df = df.withColumn("_micros", expr(to_micros(time_col)))
    exploded = micros_df.withColumn(
        "_block", expr(f"explode(sequence({first_block}, {last_block}))")
    )
    return exploded.withColumn("_own", expr(f"_block = {first_block}"))


def trailing_increase(
    series: DataFrame,
    group_cols: Sequence[str],
    counters: Sequence[str],
    lookback_seconds: int = RATE_SECONDS,
) -> DataFrame:
    """For each sample, compute the counter increases over the last ``lookback_seconds``, inclusive of both bounds.

    ``series`` must have one row per group and sampled_at. A decrease is treated as a counter reset to zero.
    Only deltas inside the window are summed, so values outside it cannot cause precision loss.
    """
    ordered_window = Window.partitionBy(*group_cols, "_block").orderBy("_micros")
    lookback_window = ordered_window.rangeBetween(
        -lookback_seconds * MICROS_PER_SECOND, -1
    )

    blocks_df = with_time_blocks(series, "sampled_at", lookback_seconds)
    blocks_df = blocks_df.withColumns(
        {f"{name}_next": lead(name).over(ordered_window) for name in counters}
    )
    deltas = {
        name: expr(f"IF({name}_next < {name}, {name}_next, {name}_next - {name})")
        for name in counters
    }
    span_micros = coalesce(
        col("_micros") - F.min("_micros").over(lookback_window), lit(0)
    )
    window_stats = {
        "window_samples": count("*").over(lookback_window) + 1,
        "window_seconds": span_micros / MICROS_PER_SECOND,
        **{
            f"{name}_increase": coalesce(F.sum(delta).over(lookback_window), lit(0.0))
            for name, delta in deltas.items()
        },
    }
    return (
        blocks_df.withColumns(window_stats)
        .filter("_own")
        .select(*group_cols, "sampled_at", *window_stats)
    )


def bucket_rates(samples: DataFrame, lookback_seconds: int = RATE_SECONDS) -> DataFrame:
    """Compute the trailing increase and per-second rate of each instance's latency buckets, without extrapolation."""
    buckets = filter_finite_samples(
        samples, [f"{LATENCY_HISTOGRAM}_bucket"]
    ).withColumn("le", expr("metric_labels['le']"))
    series = aggregate(
        buckets.filter("le IS NOT NULL"),
        ["instance", "le", "sampled_at"],
        "max(sample_value) AS total",
    )
    return trailing_increase(
        series, ["instance", "le"], ["total"], lookback_seconds
    ).selectExpr(
        "instance",
        "le",
        "sampled_at",
        "window_samples",
        "total_increase AS increase",
        "try_divide(total_increase, window_seconds) AS rate",
    )


def class_totals(samples: DataFrame) -> DataFrame:
    """Return each instance's normal_total and fraud_total prediction counts at timestamps where it reported both."""
    conditions = {
        "normal_total": "metric_labels['prediction'] = '0'",
        "fraud_total": "metric_labels['prediction'] = '1'",
    }
    return aligned_series(samples, [PREDICTIONS_COUNTER], conditions)


def mean_latencies(
    samples: DataFrame, lookback_seconds: int = RATE_SECONDS
) -> DataFrame:
    """Compute each instance's mean_latency over the last ``lookback_seconds``, or null if it served no requests."""
    metrics = {
        "spent": f"{LATENCY_HISTOGRAM}_sum",
        "served": f"{LATENCY_HISTOGRAM}_count",
    }
    aligned = aligned_series(
        samples,
        list(metrics.values()),
        {name: f"metric = '{m}'" for name, m in metrics.items()},
    )
    return trailing_increase(
        aligned, ["instance"], list(metrics), lookback_seconds
    ).selectExpr(
        "instance",
        "sampled_at",
        "try_divide(spent_increase, served_increase) AS mean_latency",
    )
