"""Attrition risk analytics on Spark: HR data preparation, model training, explanation, tracking and scoring."""

__version__ = "0.1.0"
