"""Preparation job: build report data and encoded train, validation and test splits from the raw HR sheet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.operators.cleaning import filter_by_rules
from stayscore.operators.encoding import OneHotEncoder
from stayscore.operators.features import FeatureSet
from stayscore.operators.imputation import Imputer
from stayscore.operators.profiling import require_unique
from stayscore.operators.schema import require_columns
from stayscore.operators.splitting import FOLD, SPLIT, stratify, write_splits
from stayscore.plans.cleaning import (
    REPORT_DATA,
    CleaningPlan,
    with_numeric_satisfaction,
)
from stayscore.plans.hr_features import (
    NUMERIC_COLUMNS,
    STANDARD_FEATURES,
    TEXT_COLUMNS,
    fit_features,
    survey_columns,
    with_survey_fields,
)
from stayscore.session import run_in_parallel
from stayscore.sources.storage import write_table
from stayscore.sources.tables import SURVEY_COLUMNS, read_employees

PREPARATION = "preparation"
LEVELS = "levels.json"
SURVEY_TEXT_COLUMNS = tuple(
    name for name, dtype in SURVEY_COLUMNS.items() if dtype == "string"
)

_NON_FEATURE_COLUMNS = (
    hr.EMPLOYEE_ID,
    hr.REQUEST_ID,
    hr.LABEL,
    hr.TARGET,
    SPLIT,
    FOLD,
    "as_of",
    "received_at",
)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing pipeline that applies the same transformations to new rows."""

    imputer: Imputer
    features: FeatureSet
    encoder: OneHotEncoder

    def transform(self, df: DataFrame) -> DataFrame:
        """Repair, impute, add features and encode. Rows are transformed independently and none is dropped."""
        repaired_df = with_numeric_satisfaction(require_columns(df, hr.FEATURES))
        return self.encoder.transform(
            self.features.transform(self.imputer.transform(repaired_df))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted statistics to ``folder``."""
        self.features.save(spark, f"{folder}/features")
        self.imputer.save(spark, f"{folder}/fill_values.json")
        self.encoder.save(spark, f"{folder}/{LEVELS}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preparation:
        """Load a pipeline written by ``save``."""
        return cls(
            Imputer.load(spark, f"{folder}/fill_values.json"),
            FeatureSet.load(spark, f"{folder}/features", STANDARD_FEATURES),
            OneHotEncoder.load(spark, f"{folder}/{LEVELS}"),
        )


def write_feature_report(
    clean_df: DataFrame, folder: str
) -> tuple[DataFrame, FeatureSet]:
    """Write the cleaned rows with the standard features as report data; return it and the fitted features."""
    features = fit_features(clean_df)
    return (
        write_table(features.transform(clean_df), folder, REPORT_DATA["post"]),
        features,
    )


def write_report_data(
    cleaning: CleaningPlan, folder: str
) -> tuple[DataFrame, FeatureSet]:
    """Write the cleaning reports and derive ``report_post`` from ``report_pre``; return it and the fitted features."""
    return write_feature_report(
        filter_by_rules(cleaning.write_report(folder), cleaning.rules), folder
    )


def clean_unique_sheet(
    spark: SparkSession, path: str, outlier_columns: Sequence[str] = hr.NUMBERS
) -> CleaningPlan:
    """Read and clean the sheet at ``path``; raise if it is missing, lacks a required column or has duplicate ids."""
    raw_df = read_employees(spark, path)
    cleaning, _ = run_in_parallel(
        spark,
        [
            lambda: CleaningPlan.fit(raw_df, outlier_columns),
            lambda: require_unique(raw_df, hr.EMPLOYEE_ID),
        ],
    )
    return cleaning


def prepare(
    spark: SparkSession, sheet_path: str, folder: str, seed: int = hr.SEED
) -> tuple[DataFrame, Preparation]:
    """Run the job and return the written splits, with the ``split`` column, and the fitted ``Preparation``.

    Writes ``report_pre``, ``report_post``, ``cleaning_steps``, ``unexpected_labels``, ``sets`` and ``preparation``
    to ``folder``. Each is fully overwritten, so an interrupted job can safely be rerun.
    """
    cleaning = clean_unique_sheet(spark, sheet_path)
    features_df, features = write_report_data(cleaning, folder)
    df = with_survey_fields(
        sql.select(
            features_df, [hr.EMPLOYEE_ID, hr.TARGET, *NUMERIC_COLUMNS, *TEXT_COLUMNS]
        ),
        seed=seed,
    )
    encoder, split_df = run_in_parallel(
        spark,
        [
            lambda: OneHotEncoder.fit(df, [*TEXT_COLUMNS, *SURVEY_TEXT_COLUMNS]),
            lambda: stratify(df, hr.EMPLOYEE_ID, seed=seed),
        ],
    )
    feature_modes = {name: cleaning.imputer.modes[name] for name in hr.CATEGORIES}
    preparation = Preparation(
        Imputer(cleaning.imputer.medians, feature_modes), features, encoder
    )
    written_df, _ = run_in_parallel(
        spark,
        [
            lambda: write_splits(split_df, folder, widen=encoder.transform),
            lambda: preparation.save(spark, f"{folder}/{PREPARATION}"),
        ],
    )
    return written_df, preparation


def model_columns(
    df: DataFrame,
    survey: bool = False,
    correlated: bool = False,
    only: Sequence[str] | None = None,
) -> list[str]:
    """Return the names of the model's input columns, in schema order.

    Id, timestamp and label columns are always excluded. Survey fields and durations correlated with tenure are
    excluded unless requested. ``only`` restricts the result to the given columns.
    """
    excluded = {
        *_NON_FEATURE_COLUMNS,
        *(() if correlated else hr.TENURE_SPANS),
        *(() if survey else survey_columns(df)),
    }
    columns = require_columns(df, only or ()).columns
    return [
        name
        for name in columns
        if name not in excluded and (only is None or name in only)
    ]
