"""Expressions for encoding Yes/No labels as 0/1 targets and thresholding probabilities into predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, raise_error, when

from stayscore.hr import PROBABILITY

YES = "Yes"
NO = "No"


def encode_target_lenient(label: Column) -> Column:
    """Encode an exact ``Yes`` as 1 and everything else, including null, as 0."""
    return label.eqNullSafe(YES).cast("int")


def strict_target(label: Column, fail: bool = False) -> Column:
    """Encode ``Yes`` as 1 and ``No`` as 0. Any other label maps to null, or fails the job if ``fail`` is set."""
    encoded = when(label == YES, 1).when(label == NO, 0)
    if not fail:
        return encoded
    return encoded.otherwise(
        raise_error(format_string("Label is neither Yes nor No: %s", label))
    )


def predict_at_cutoff(cutoff: float) -> Column:
    """Predict attrition when the probability is at or above ``cutoff``."""
    return col(PROBABILITY) >= cutoff


def predict_at_default_cutoff() -> Column:
    """Predict attrition when the probability is strictly above 0.5, the model's default decision rule."""
    return col(PROBABILITY) > 0.5
