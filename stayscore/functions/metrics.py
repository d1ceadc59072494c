"""Classification metrics as SQL expressions over the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""

from __future__ import annotations

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
CLASS_METRICS = ("precision", "recall", "f1_score")
STANDARD_METRICS = (
    "f1_score",
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "roc_auc",
)

TOTAL_COUNT = "(tn + fp + fn + tp)"
ACCURACY = f"(tn + tp) / {TOTAL_COUNT}"

# (true positives, false negatives, false positives) when each class is treated as the positive class.
_CONFUSION_CELLS_BY_CLASS = {0: ("tn", "fp", "fn"), 1: ("tp", "fn", "fp")}


def support(label: int) -> str:
    """Return SQL for the number of rows whose true class is ``label``."""
    true_pos, false_neg, _ = _CONFUSION_CELLS_BY_CLASS[label]
    return f"({true_pos} + {false_neg})"


def class_is_present(label: int) -> str:
    """Return SQL that checks whether ``label`` occurs as a true or predicted class."""
    return f"({' + '.join(_CONFUSION_CELLS_BY_CLASS[label])} > 0)"


def class_metric_sql(metric: str, label: int) -> str:
    """Return SQL for the precision, recall or F1 of one class, treating 0/0 as 0."""
    true_pos, false_neg, false_pos = _CONFUSION_CELLS_BY_CLASS[label]
    operands = {
        "precision": f"{true_pos}, {true_pos} + {false_pos}",
        "recall": f"{true_pos}, {true_pos} + {false_neg}",
        "f1_score": f"2 * {true_pos}, 2 * {true_pos} + {false_neg} + {false_pos}",
    }[metric]
    return f"coalesce(try_divide({operands}), 0D)"


def weighted(metric: str) -> str:
    """Return SQL for the support-weighted average of a per-class metric."""
    return f"({class_metric_sql(metric, 0)} * {support(0)} + {class_metric_sql(metric, 1)} * {support(1)}) / {TOTAL_COUNT}"


# Mean recall over the classes with non-zero support.
BALANCED_ACCURACY = f"({class_metric_sql('recall', 0)} + {class_metric_sql('recall', 1)}) / (sign({support(0)}) + sign({support(1)}))"

# Standard metrics derived from the confusion matrix. ``roc_auc`` is excluded because it needs ranked scores.
OVERALL_METRICS = {
    "f1_score": weighted("f1_score"),
    "accuracy": ACCURACY,
    "balanced_accuracy": BALANCED_ACCURACY,
    "precision": weighted("precision"),
    "recall": ACCURACY,
}
