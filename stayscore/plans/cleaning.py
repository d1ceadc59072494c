"""Clean the raw HR sheet: repair and impute values, then filter out ineligible, outlier and inconsistent rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import StringType

from stayscore import hr
from stayscore.functions import sql
from stayscore.functions.labels import NO, YES
from stayscore.functions.numbers import repair_quoted_number
from stayscore.operators.cleaning import (
    STEP_COUNTS_SCHEMA,
    Rules,
    drop_sparse,
    filter_by_rules,
    observe_steps,
    step_counts,
    with_target,
)
from stayscore.operators.imputation import Imputer, require_same_shape
from stayscore.operators.outliers import OutlierLimits
from stayscore.operators.profiling import count_invalid_values
from stayscore.operators.schema import columns_of_type, require_columns
from stayscore.session import run_in_parallel, create_local_df, spread
from stayscore.sources.storage import write_table
from stayscore.sources.tables import SHEET_COLUMNS

log = logging.getLogger(__name__)

ADULT_AGE = 18
ELIGIBILITY = {"has_tenure": f"{hr.TENURE} > 0", "adult": f"age >= {ADULT_AGE}"}
CLEAN_COLUMNS = (hr.EMPLOYEE_ID, *hr.FEATURES, hr.TARGET)

# Report datasets: "pre" is before outlier removal; "post" is after it and includes the derived features.
REPORT_DATA = {"pre": "report_pre", "post": "report_post"}


def with_numeric_satisfaction(df: DataFrame) -> DataFrame:
    """Parse the satisfaction score as a number if it is still a string column."""
    if hr.SATISFACTION not in columns_of_type(df, StringType):
        return df
    return df.withColumn(hr.SATISFACTION, repair_quoted_number(hr.SATISFACTION))


def row_rules(limits: OutlierLimits) -> Rules:
    """Return the ordered validation rules that an imputed row must pass.

    Imputed rows contain no NaN, so plain comparisons suffice. This keeps the generated code for a scan with all
    imputations and rules small enough for JIT compilation, which makes it several times faster.
    """
    consistent = sql.all_of(f"{span} <= {hr.TENURE}" for span in hr.TENURE_SPANS)
    return ELIGIBILITY | {
        "no_outlier": sql.all_of(limits.within().values()),
        "consistent": consistent,
    }


@dataclass(frozen=True)
class CleaningPlan:
    """An imputed sheet with its target column (``filled``) and its row validation ``rules``.

    All statistics are inlined as literals, so each stage is a projection and a filter over the raw scan.
    """

    raw: DataFrame
    filled: DataFrame
    imputer: Imputer
    rules: Rules

    @classmethod
    def fit(
        cls, raw_df: DataFrame, outlier_columns: Sequence[str] | None = hr.NUMBERS
    ) -> CleaningPlan:
        """Fit the imputer on all rows and the outlier limits on eligible rows.

        If ``outlier_columns`` is None, only the eligibility rules are applied.
        """
        spark = raw_df.sparkSession
        repaired_df = with_numeric_satisfaction(require_columns(raw_df, SHEET_COLUMNS))
        imputer, (dense_df, _) = run_in_parallel(
            spark,
            [
                lambda: Imputer.fit(repaired_df, [*hr.FEATURES, hr.LABEL]),
                lambda: drop_sparse(repaired_df, protected=list(SHEET_COLUMNS)),
            ],
        )
        log.info(
            "Dropped as mostly empty: %s",
            [name for name in raw_df.columns if name not in dense_df.columns],
        )
        imputed_df = imputer.transform(dense_df)
        limits, _ = run_in_parallel(
            spark,
            [
                lambda: OutlierLimits.fit(
                    filter_by_rules(imputed_df, ELIGIBILITY), outlier_columns or ()
                ),
                lambda: require_same_shape(dense_df, imputed_df),
            ],
        )
        rules = ELIGIBILITY if outlier_columns is None else row_rules(limits)
        return cls(raw_df, with_target(imputed_df).drop(hr.LABEL), imputer, rules)

    @property
    def eligible(self) -> DataFrame:
        """Imputed rows for adults with positive tenure, including outliers."""
        return filter_by_rules(self.filled, ELIGIBILITY)

    @property
    def clean(self) -> DataFrame:
        """Imputed rows that pass all rules."""
        return filter_by_rules(self.filled, self.rules)

    def step_counts(self) -> DataFrame:
        """Count the rows and the leavers remaining after each cleaning step."""
        return step_counts(self.filled, {"filled": "true", **self.rules})

    def write_report(self, folder: str) -> DataFrame:
        """Write the eligible rows as report data, plus step counts and invalid labels; return the report data."""
        spark = self.raw.sparkSession
        observation = Observation()
        invalid_labels_df = count_invalid_values(self.raw, hr.LABEL, [YES, NO])
        # Observe row counts after any shuffle; otherwise a retried task would be counted twice.
        observed_df = observe_steps(
            spread(self.filled), {"filled": "true", **self.rules}, observation
        )
        report_df, invalid_examples = run_in_parallel(
            spark,
            [
                lambda: write_table(
                    filter_by_rules(observed_df, ELIGIBILITY),
                    folder,
                    REPORT_DATA["pre"],
                ),
                lambda: write_table(
                    invalid_labels_df, folder, "unexpected_labels"
                ).take(10),
            ],
        )
        steps = observation.get["steps"]
        write_table(
            create_local_df(spark, steps, STEP_COUNTS_SCHEMA).coalesce(1),
            folder,
            "cleaning_steps",
        )
        if invalid_examples:
            log.warning(
                "Rows have labels other than Yes and No, such as %s",
                dict(invalid_examples),
            )
        for step in steps:
            log.info(
                "Step %s removed %d rows and left %d",
                step.step,
                step.rows_removed,
                step.rows_out,
            )
        return report_df


def clean_sheet(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned rows, selecting the expected columns first so that no other column is read."""
    return CleaningPlan.fit(sql.select(raw_df, SHEET_COLUMNS)).clean
