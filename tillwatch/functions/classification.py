"""SQL expressions for predicted labels, confusion matrix counts and classification metrics."""

from tillwatch.functions.numbers import literal, share

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")

# Drift checks classify a row as fraud above this probability, regardless of the model's own threshold.
DEFAULT_THRESHOLD = 0.5
# A model whose F1 is below this counts as degraded.
MIN_F1 = 0.5

_METRIC_EXPRS = {
    "precision_score": share("tp", "tp + fp"),
    "recall_score": share("tp", "tp + fn"),
    "f1_score": share("2 * tp", "2 * tp + fp + fn"),
}
METRIC_COLUMNS = tuple(_METRIC_EXPRS)


def predict_label(probability: str, threshold: float, inclusive: bool) -> str:
    """Return SQL for the predicted label: 1 for fraud, else 0.

    The threshold is inclusive for serving and exclusive for evaluation and drift checks.
    """
    return f"int({probability} {'>=' if inclusive else '>'} {literal(threshold)})"


def prediction_text(prediction: str) -> str:
    """Return SQL that maps a prediction to its display text."""
    return f"CASE {prediction} WHEN 1 THEN 'Fraud detected' WHEN 0 THEN 'Normal transaction' END"


def confusion_conditions(prediction: str, label: str) -> dict[str, str]:
    """Return SQL predicates for tp, fp, tn and fn, with fraud as the positive class.

    Rows labeled neither 0 nor 1 match none of them.
    """
    cells = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    return {
        name: f"{prediction} = {predicted} AND {label} = {actual}"
        for name, (predicted, actual) in cells.items()
    }


def confusion_counts(prediction: str, label: str) -> list[str]:
    """Return aggregate expressions that count the rows matching each of the ``confusion_conditions``."""
    return [
        f"count_if({condition}) AS {name}"
        for name, condition in confusion_conditions(prediction, label).items()
    ]


def class_counts(label: str = "is_fraud") -> list[str]:
    """Return aggregate expressions that count the rows in each class, as class_0 and class_1."""
    return [f"count_if({label} = {value}) AS class_{value}" for value in (0, 1)]


def classification_metrics() -> list[str]:
    """Return precision, recall and F1 expressions over columns tp, fp and fn. Each is 0 if its denominator is 0."""
    return [f"{expr} AS {name}" for name, expr in _METRIC_EXPRS.items()]
