"""Tree classifiers: training with MLlib, tuning, scoring and explanation."""
