"""Metrics over the prediction log: distributions, quality summaries, counters and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, to_date

from tillwatch.functions.classification import (
    CONFUSION_COLUMNS,
    MIN_F1,
    DEFAULT_THRESHOLD,
    METRIC_COLUMNS,
    confusion_conditions,
    confusion_counts,
    predict_label,
    classification_metrics,
)
from tillwatch.functions.numbers import literal
from tillwatch.functions.times import window_end, window_start
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.frames import aggregate, last_n_per_group
from tillwatch.operators.ordering import with_running_sums
from tillwatch.operators.quantiles import QUARTILES, exact_quantiles, grouped_quantiles
from tillwatch.operators.series import LATENCY_HISTOGRAM, PREDICTIONS_COUNTER

RECENT_PREDICTIONS = 1000
SCRAPE_SECONDS = 15

QUALITY_GAUGES = dict(
    zip(("model_precision", "model_recall", "model_f1_score"), METRIC_COLUMNS)
)
# (metric name, labels, column) for each series exported from ``running_metrics``.
RUNNING_SERIES = (
    (PREDICTIONS_COUNTER, "map('prediction', '0')", "normal_total"),
    (PREDICTIONS_COUNTER, "map('prediction', '1')", "fraud_total"),
    (f"{LATENCY_HISTOGRAM}_count", "map()", "latency_count"),
    (f"{LATENCY_HISTOGRAM}_sum", "map()", "latency_sum"),
    *[(gauge, "map()", gauge) for gauge in QUALITY_GAUGES],
)

# Histogram bucket upper bounds: steps of 0.1 for probability, and the Prometheus defaults for latency in seconds.
PROBABILITY_BOUNDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def _moment_aggregates(score_column: str) -> list[str]:
    return [
        f"count({score_column}) AS n",
        f"avg({score_column}) AS mean_p",
        f"stddev_pop({score_column}) AS std_p",
        f"min({score_column}) AS min_p",
        f"max({score_column}) AS max_p",
        f"avg({predict_label(score_column, DEFAULT_THRESHOLD, inclusive=False)}) AS fraud_ratio",
    ]


def describe_probabilities(
    scored_df: DataFrame, score_column: str
) -> dict[str, float | None]:
    """Return the mean, standard deviation, min, max, exact quartiles and fraction above 0.5 of a score column."""
    stats = scored_df.selectExpr(*_moment_aggregates(score_column)).first().asDict()
    quartiles = exact_quantiles(
        scored_df, score_column, stats.pop("n"), list(QUARTILES.values())
    )
    return stats | dict(zip(QUARTILES, quartiles))


def probability_distribution(log_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``describe_probabilities`` statistics for each group in the prediction log."""
    scores = nullify_non_finite(log_df.select(*by, "probability"))
    quartiles = grouped_quantiles(scores, "probability", by, QUARTILES)
    stats = aggregate(scores, by, *_moment_aggregates("probability")).join(
        quartiles, list(by), "left"
    )
    return stats.select(
        *by, "n", "mean_p", "std_p", "min_p", "max_p", *QUARTILES, "fraud_ratio"
    )


def summarize_predictions(log_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize scores, fraud ratio and latency per non-empty group, plus quality metrics if any row is labeled."""
    summary = aggregate(
        nullify_non_finite(log_df),
        by,
        "max(log_id) AS last_log_id",
        "count(*) AS total_predictions",
        "avg(probability) AS mean_probability",
        "stddev_pop(probability) AS std_probability",
        "avg(prediction) AS fraud_ratio",
        "avg(inference_time) AS avg_inference_time",
        *confusion_counts("prediction", "actual_label"),
    )
    null_if_unlabeled = {
        name: expr(f"IF(tp + fp + tn + fn > 0, {name}, NULL)")
        for name in (*CONFUSION_COLUMNS, *METRIC_COLUMNS)
    }
    return (
        summary.filter("total_predictions > 0")
        .selectExpr("*", *classification_metrics())
        .withColumns(null_if_unlabeled)
    )


def recent_summary(
    log_df: DataFrame, window_size: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Summarize the latest ``window_size`` predictions across all services."""
    return summarize_predictions(
        log_df.orderBy(desc("log_id")).limit(window_size)
    ).drop("last_log_id")


def quality_gauges(
    log_df: DataFrame, window_size: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Return F1, precision and recall gauges for each service with labels in its latest ``window_size`` predictions."""
    summary = summarize_predictions(
        last_n_per_group(log_df, ["service"], "log_id", window_size), ["service"]
    )
    gauges = "map('model_f1_score', f1_score, 'model_precision', precision_score, 'model_recall', recall_score)"
    return summary.filter("f1_score IS NOT NULL").selectExpr(
        "service", f"explode({gauges}) AS (metric, metric_value)"
    )


def running_metrics(
    log_df: DataFrame,
    scrape_seconds: int = SCRAPE_SECONDS,
    window_size: int = RECENT_PREDICTIONS,
) -> DataFrame:
    """Reconstruct each service's metrics at the end of every scrape interval in which it logged predictions.

    Counters are cumulative. Quality gauges cover the latest ``window_size`` predictions and are null if none of
    them is labeled. Their counts are differences of running counts, so a larger window adds no cost.
    """
    if scrape_seconds < 1 or window_size < 1:
        raise ValueError("The scrape interval and the window size must be at least 1")
    counters = {
        "normal_total": "int(prediction = 0)",
        "fraud_total": "int(prediction = 1)",
        "latency_count": "int(inference_time IS NOT NULL)",
        "latency_sum": "coalesce(inference_time, 0D)",
    }
    confusion_exprs = {
        name: f"IF({condition}, 1, 0)"
        for name, condition in confusion_conditions(
            "prediction", "actual_label"
        ).items()
    }
    sums = {"entries": "1", **counters, **confusion_exprs}
    entries = log_df.select(
        "service", "logged_at", "log_id", "prediction", "actual_label", "inference_time"
    )
    totals = with_running_sums(
        nullify_non_finite(entries), ["logged_at", "log_id"], sums, ["service"]
    )
    bucketed = totals.withColumn(
        "sampled_at", expr(window_end("logged_at", scrape_seconds))
    )
    scrapes = aggregate(
        bucketed,
        ["service", "sampled_at"],
        *[f"max_by({name}, entries) AS {name}" for name in sums],
    )
    expired = totals.selectExpr(
        "service",
        f"entries + {window_size} AS entries",
        *[f"{c} AS expired_{c}" for c in confusion_exprs],
    )
    window_counts = {
        name: expr(f"{name} - coalesce(expired_{name}, 0)") for name in confusion_exprs
    }
    windows = scrapes.join(expired, ["service", "entries"], "left").withColumns(
        window_counts
    )
    return windows.selectExpr(
        "*", "tp + fp + tn + fn AS labeled_rows", *classification_metrics()
    ).selectExpr(
        "service",
        "sampled_at",
        *counters,
        "labeled_rows",
        *[
            f"IF(labeled_rows > 0, {score}, NULL) AS {gauge}"
            for gauge, score in QUALITY_GAUGES.items()
        ],
    )


def daily_quality(log_df: DataFrame) -> DataFrame:
    """Summarize predictions per service and day, with a ``degraded`` flag that is null for days without labels."""
    daily_summary = summarize_predictions(
        log_df.withColumn("log_day", to_date("logged_at")), ["service", "log_day"]
    )
    return daily_summary.drop("last_log_id").withColumn(
        "degraded", col("f1_score") < MIN_F1
    )


def exported_metrics(
    log_df: DataFrame,
    probability_bounds: Sequence[float] = PROBABILITY_BOUNDS,
    latency_bounds: Sequence[float] = LATENCY_BOUNDS,
) -> DataFrame:
    """Return each service's class counters and cumulative histograms as (metric, metric_labels, metric_value) rows."""
    series = [
        (
            "fraud_predictions_total",
            f"map('prediction', '{c}')",
            f"count_if(prediction = {c})",
        )
        for c in (0, 1)
    ]
    for metric, column, bounds in [
        ("fraud_prediction_probability", "probability", probability_bounds),
        ("inference_latency_seconds", "inference_time", latency_bounds),
    ]:
        for bound in sorted(map(float, bounds)):
            series.append(
                (
                    f"{metric}_bucket",
                    f"map('le', '{bound}')",
                    f"count_if({column} <= {literal(bound)})",
                )
            )
        series.append((f"{metric}_bucket", "map('le', '+Inf')", f"count({column})"))
        series.append((f"{metric}_count", "map()", f"count({column})"))
        series.append((f"{metric}_sum", "map()", f"coalesce(sum({column}), 0D)"))
    structs_sql = ", ".join(
        f"struct('{metric}' AS metric, {labels} AS metric_labels, double({value}) AS metric_value)"
        for metric, labels, value in series
    )
    per_service = aggregate(
        nullify_non_finite(log_df), ["service"], f"array({structs_sql}) AS series"
    )
    return per_service.selectExpr("service", "inline(series)")


def windowed_metrics(
    log_df: DataFrame,
    window_seconds: int = 300,
    bounds: Sequence[float] = PROBABILITY_BOUNDS,
) -> DataFrame:
    """Aggregate counts, cumulative probability buckets and latency by service, tumbling window and predicted class."""
    buckets_sql = ", ".join(
        f"count_if(probability <= {literal(bound)})" for bound in bounds
    )
    return aggregate(
        nullify_non_finite(log_df).withColumn(
            "window_start", expr(window_start("logged_at", window_seconds))
        ),
        ["service", "window_start", "prediction"],
        "count(*) AS prediction_count",
        f"array({buckets_sql}) AS probability_buckets",
        "coalesce(sum(probability), 0D) AS probability_sum",
        "count(inference_time) AS latency_count",
        "coalesce(sum(inference_time), 0D) AS latency_sum",
    )
