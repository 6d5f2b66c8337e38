"""Model evaluation: precision-recall curves, threshold tuning and classification reports.

Inputs have the columns probability and actual_label, like the prediction log. Only rows labeled
0 or 1 are evaluated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    struct,
    when,
)

from tillwatch.functions.classification import (
    DEFAULT_THRESHOLD,
    METRIC_COLUMNS,
    confusion_counts,
    predict_label,
    classification_metrics,
)
from tillwatch.functions.numbers import is_finite, literal, literal_array, share
from tillwatch.functions.search import with_count_below
from tillwatch.operators.features import with_amount_features
from tillwatch.operators.frames import aggregate, bounded_window, fill_missing_keys
from tillwatch.operators.ordering import running_counts
from tillwatch.operators.scoring import ModelBundle, with_probability
from tillwatch.session import materialize

# Avoids division by zero in a curve point's F1 when precision and recall are both 0.
F1_SMOOTHING = 1e-8

_CANDIDATES_PER_TOLERANCE = 80
_AVERAGE_PRECISION = (
    f"least({share('sum(frauds_at * precision_score)', 'max(frauds)')}, 1D)"
)


def _filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(f"actual_label IN (0, 1) AND {is_finite('probability')}")


def precision_recall_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one curve point per group and distinct probability, using it as an inclusive fraud threshold.

    Each point has tp, fp, precision, recall and F1, plus frauds_at (the fraud count exactly at the
    threshold) and the group totals frauds and labeled_rows.
    """
    negated_df = _filter_valid_scores(scored_df).selectExpr(
        *group_cols, "0D - probability AS negated", "actual_label"
    )
    counts_df = running_counts(
        negated_df,
        "negated",
        {"fraud": "actual_label = 1", "normal": "actual_label = 0"},
        group_cols,
    )
    curve_df = counts_df.selectExpr(
        *group_cols,
        "0D - negated AS threshold",
        "fraud_upto AS tp",
        "normal_upto AS fp",
        "fraud_upto / (fraud_upto + normal_upto) AS precision_score",
        f"{share('fraud_upto', 'fraud_total')} AS recall_score",
        "fraud AS frauds_at",
        "fraud_total AS frauds",
        "fraud_total + normal_total AS labeled_rows",
    )
    f1 = f"2 * precision_score * recall_score / (precision_score + recall_score + {literal(F1_SMOOTHING)})"
    return curve_df.withColumn("f1_score", expr(f1))


def summarize_curve(curve_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's totals, average precision (auprc) and best-F1 point, using the lowest threshold on ties."""
    summary_df = aggregate(
        curve_df,
        group_cols,
        "max(labeled_rows) AS labeled_rows",
        "max(frauds) AS frauds",
        f"{_AVERAGE_PRECISION} AS auprc",
        f"min(struct(-f1_score, threshold, {', '.join(METRIC_COLUMNS)})) AS best",
    )
    return summary_df.select(
        *group_cols,
        "labeled_rows",
        "frauds",
        "auprc",
        *[f"best.{name}" for name in ("threshold", *METRIC_COLUMNS)],
    )


def sketch_best_threshold(scored_df: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find a threshold whose F1 is within ``tolerance`` of the optimum.

    Also returns that threshold's exact F1 and an average precision estimate within the same tolerance.

    Candidate thresholds come from a bounded sample of the fraud scores. Rows are bucketed by candidate, which
    avoids a global sort and keeps the counts at each candidate exact. If a fraction d of the frauds falls between
    two candidates, the F1 error is at most 2d; the probability that any d exceeds half the tolerance is below 1e-12.
    """
    valid_df = _filter_valid_scores(scored_df).select("probability", "actual_label")
    fraud_df = valid_df.filter("actual_label = 1").select("probability")
    sample_df = fraud_df.sample(
        min(1.0, _CANDIDATES_PER_TOLERANCE / tolerance / max(fraud_df.count(), 1)),
        seed=0,
    )
    candidates = sorted(set(sample_df.toArrow()["probability"].to_pylist()))
    candidate_array = literal_array(candidates, "double")

    # Odd buckets hold the candidates and even buckets the intervals between them, so tied scores are counted separately.
    indexed_df = with_count_below(
        valid_df, "below", col("probability"), candidate_array, len(candidates)
    )
    bucket = 2 * col("below") + get(candidate_array, "below").eqNullSafe(
        col("probability")
    ).cast("int")
    agg_exprs = (
        "min(probability) AS threshold",
        "sum(actual_label) AS frauds_at",
        "count(*) AS n",
    )
    buckets_df = aggregate(indexed_df.withColumn("cell", bucket), ["cell"], *agg_exprs)
    descending_window = bounded_window("cell").orderBy(desc("cell"))
    curve_df = buckets_df.select(
        "*",
        F.sum("frauds_at").over(descending_window).alias("tp"),
        F.sum("n").over(descending_window).alias("called"),
        F.sum("frauds_at").over(bounded_window("cell")).alias("frauds"),
    ).selectExpr(
        "*", "tp / called AS precision_score", "2 * tp / (called + frauds) AS f1"
    )
    return curve_df.selectExpr(
        "coalesce(sum(n), 0) AS labeled_rows",
        "coalesce(sum(frauds_at), 0) AS frauds",
        "max_by(threshold, struct(f1, -threshold)) FILTER (WHERE tp > 0) AS threshold",
        "coalesce(max(f1), 0D) AS f1_score",
        f"{_AVERAGE_PRECISION} AS auprc_estimate",
    )


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Evaluate the prediction column in five rows: one per class, accuracy, macro average and weighted average."""
    class_metrics = {}
    for label, (true_pos, false_pos, false_neg) in {
        "0": ("tn", "fn", "fp"),
        "1": ("tp", "fp", "fn"),
    }.items():
        support = f"({true_pos} + {false_neg})"
        f1 = share(f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}")
        class_metrics[label] = [
            share(true_pos, f"{true_pos} + {false_pos}"),
            share(true_pos, support),
            f1,
            support,
        ]
    (*normal_metrics, normal_support), (*fraud_metrics, fraud_support) = (
        class_metrics.values()
    )
    total = f"{normal_support} + {fraud_support}"
    report_rows = {
        **class_metrics,
        "accuracy": ["double(NULL)", "double(NULL)", share("tp + tn", total), total],
        "macro avg": [
            *(f"({a} + {b}) / 2" for a, b in zip(normal_metrics, fraud_metrics)),
            total,
        ],
        "weighted avg": [
            *(
                share(f"{a} * {normal_support} + {b} * {fraud_support}", total)
                for a, b in zip(normal_metrics, fraud_metrics)
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report_rows.items()
    )
    counts_df = predictions_df.filter("actual_label IN (0, 1)").selectExpr(
        *confusion_counts("prediction", "actual_label")
    )
    return counts_df.selectExpr(
        f"stack({len(report_rows)}, {stack_args}) AS (report_row, {', '.join(METRIC_COLUMNS)}, support)"
    )


def compare_threshold_rules(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Compute metrics for the serving, evaluation and drift threshold rules in a single pass."""
    rules = {
        "serving": (threshold, True),
        "evaluation": (threshold, False),
        "drift": (DEFAULT_THRESHOLD, False),
    }
    rule_structs = []
    for name, (rule_threshold, inclusive) in rules.items():
        prediction = predict_label("probability", rule_threshold, inclusive)
        counts_sql = ", ".join(
            [
                f"count_if({prediction} = 1) AS flagged",
                *confusion_counts(prediction, "actual_label"),
            ]
        )
        rule_structs.append(
            f"struct('{name}' AS rule_name, {literal(float(rule_threshold))} AS threshold, {counts_sql})"
        )
    counts_df = scored_df.filter(is_finite("probability")).selectExpr(
        f"array({', '.join(rule_structs)}) AS outcomes"
    )
    return counts_df.selectExpr("inline(outcomes)").selectExpr(
        "*", *classification_metrics()
    )


def with_model_predictions(
    df: DataFrame, bundles: Mapping[str, ModelBundle]
) -> DataFrame:
    """Add a verdicts array with each bundle's name, probability and prediction under the evaluation rule.

    ``df`` must contain the payload and time features. Each model uses its own amount statistics.
    """
    scored_df, prediction_structs = df, []
    for index, (name, bundle) in enumerate(bundles.items()):
        scored_df = with_probability(
            with_amount_features(scored_df, bundle.reference_stats),
            bundle,
            f"_p{index}",
        )
        prediction = expr(
            predict_label(f"_p{index}", bundle.threshold, inclusive=False)
        ).alias("prediction")
        prediction_structs.append(
            struct(
                lit(name).alias("bundle"),
                col(f"_p{index}").alias("probability"),
                prediction,
            )
        )
    return scored_df.select(*df.columns, array(*prediction_structs).alias("verdicts"))


def compare_models(
    predictions_df: DataFrame, bundle_names: Sequence[str], baseline: str
) -> DataFrame:
    """Evaluate ``with_model_predictions`` output against is_fraud and flag bundles with a higher F1 than ``baseline``."""
    scored_df = materialize(
        predictions_df.filter("is_fraud IN (0, 1)").selectExpr(
            "is_fraud AS actual_label", "inline(verdicts)"
        )
    )
    curve_summary_df = summarize_curve(
        precision_recall_curve(scored_df, ["bundle"]), ["bundle"]
    )
    confusion_df = aggregate(
        scored_df, ["bundle"], *confusion_counts("prediction", "actual_label")
    )
    comparison_cols = ["labeled_rows", "auprc", "f1_score"]
    metrics_df = curve_summary_df.drop(*METRIC_COLUMNS).join(
        confusion_df.selectExpr("bundle", *classification_metrics()), "bundle"
    )
    metrics_df = fill_missing_keys(
        metrics_df.select("bundle", *comparison_cols),
        "bundle",
        bundle_names,
        zero=comparison_cols,
    )
    baseline_metrics = F.max(
        when(col("bundle") == baseline, struct(*comparison_cols))
    ).alias("base")
    comparison_df = metrics_df.agg(
        collect_list(struct("*")).alias("models"), baseline_metrics
    ).selectExpr("inline(models)", "base")
    return comparison_df.selectExpr(
        "bundle",
        *comparison_cols,
        "f1_score - base.f1_score AS f1_improvement",
        "auprc - base.auprc AS auprc_improvement",
        "f1_score > base.f1_score AS should_deploy",
    )
