"""Streaming jobs that score and validate requests and maintain risk and count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore import hr
from stayscore.functions import sql
from stayscore.operators.copies import first_arrivals
from stayscore.operators.imputation import Imputer
from stayscore.operators.outliers import OutlierLimits
from stayscore.plans.cleaning import row_rules
from stayscore.plans.saved_models import SavedModel
from stayscore.streaming.job import StreamJob, append_job, upsert_job

# Maps each cleaning rule to the rejection reason for rows that fail it.
REJECTION_REASONS = {
    "has_tenure": "no_tenure",
    "adult": "under_age",
    "no_outlier": "outlier",
    "consistent": "inconsistent",
}


def scoring(
    requests: DataFrame,
    model: SavedModel,
    folder: str,
    cutoff: float = hr.SCORING_CUTOFF,
) -> StreamJob:
    """Append each request's score to ``<folder>/scores`` exactly once, even for late or duplicate requests."""
    scores_df = model.predict(requests, cutoff).select(
        hr.REQUEST_ID, hr.EMPLOYEE_ID, hr.PROBABILITY, hr.PREDICTION
    )
    deduplicated_df = first_arrivals(scores_df, hr.REQUEST_ID)
    return append_job(
        deduplicated_df, folder, {"scores": lambda df: df}, lambda stored_df: stored_df
    )


def latest_risk(
    requests: DataFrame,
    model: SavedModel,
    folder: str,
    cutoff: float = hr.SCORING_CUTOFF,
) -> StreamJob:
    """Maintain each employee's latest score by ``as_of``, breaking ties by the highest request ID."""
    valid_df = requests.where(f"{hr.EMPLOYEE_ID} IS NOT NULL")
    risk_df = model.predict(valid_df, cutoff).select(
        hr.EMPLOYEE_ID, hr.REQUEST_ID, "as_of", hr.PROBABILITY, hr.PREDICTION
    )
    return upsert_job(risk_df, folder, [hr.EMPLOYEE_ID], ["as_of", hr.REQUEST_ID])


def daily_counts(
    requests: DataFrame,
    model: SavedModel,
    folder: str,
    cutoff: float = hr.SCORING_CUTOFF,
) -> StreamJob:
    """Count predicted leavers and stayers per day and department, deduplicated by request ID."""
    keys = ["as_of_date", "department"]
    counts_df = (
        model.predict(
            requests.where("as_of IS NOT NULL AND department IS NOT NULL"), cutoff
        )
        .selectExpr(
            hr.REQUEST_ID,
            "date(as_of) AS as_of_date",
            "department",
            hr.PROBABILITY,
            hr.PREDICTION,
        )
        .transform(first_arrivals, hr.REQUEST_ID)
        .groupBy(*keys)
        .agg(
            expr(f"count_if({hr.PREDICTION} = 1) AS n_leave"),
            expr(f"count_if({hr.PREDICTION} = 0) AS n_stay"),
            expr(f"avg({hr.PROBABILITY}) AS mean_prob"),
        )
    )
    # Counts increase monotonically, so the row with the highest counts is the latest for its key.
    return upsert_job(counts_df, folder, keys, ["n_leave", "n_stay"])


def validation(requests: DataFrame, limits: OutlierLimits, folder: str) -> StreamJob:
    """Deduplicate requests, impute missing measures with the medians in ``limits`` and apply the cleaning rules.

    Valid rows go to ``<folder>/accepted``; the rest go to ``<folder>/quarantine`` with the first failed rule as
    ``verdict``. A rule that evaluates to null passes. The job's result is the ``verdict`` of every request.
    """
    when_clauses = " ".join(
        f"WHEN NOT ({rule}) THEN {sql.literal(REJECTION_REASONS[name])}"
        for name, rule in row_rules(limits).items()
    )
    imputed_df = Imputer(limits.medians, {}).transform(
        first_arrivals(requests, hr.REQUEST_ID)
    )
    transforms = {
        "accepted": lambda df: df.where("verdict = 'ok'").drop("verdict"),
        "quarantine": lambda df: df.where("verdict != 'ok'"),
    }

    def union_verdicts(accepted_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
        return quarantine_df.select(hr.REQUEST_ID, "verdict").union(
            accepted_df.selectExpr(hr.REQUEST_ID, "'ok'")
        )

    return append_job(
        imputed_df.selectExpr("*", f"CASE {when_clauses} ELSE 'ok' END AS verdict"),
        folder,
        transforms,
        union_verdicts,
    )
