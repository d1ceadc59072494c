"""Exploratory preparation job that treats ordinal scores as categorical and writes every intermediate stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayscore import hr
from stayscore.functions import sql
from stayscore.functions.numbers import format_decimal
from stayscore.operators.association import screen_features
from stayscore.operators.correlation import correlations
from stayscore.operators.encoding import OneHotEncoder
from stayscore.operators.scaling import Scaler
from stayscore.plans.hr_features import (
    NUMERIC_COLUMNS,
    SURVEY_ANSWERS,
    TEXT_COLUMNS,
    fit_features,
    with_survey_fields,
)
from stayscore.plans.prepare import SURVEY_TEXT_COLUMNS, clean_unique_sheet
from stayscore.session import cached, run_in_parallel
from stayscore.sources.run_store import RunStore
from stayscore.sources.storage import write_table, write_tables

SCALED_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name not in hr.ORDINALS)
ENCODED_COLUMNS = (*TEXT_COLUMNS, *hr.ORDINALS)


def explore(
    store: RunStore, sheet_path: str, folder: str
) -> tuple[DataFrame, OneHotEncoder]:
    """Clean the sheet, derive and screen features, then encode and scale; return the final stage and its encoder.

    Writes the ``unencoded``, ``encoded`` and ``scaled`` stages to ``folder``, along with ``correlations``,
    ``feature_tests`` and ``one_hot_mapping``. The scaler is logged as a run.
    """
    spark = store.spark
    cleaning = clean_unique_sheet(
        spark, sheet_path, [name for name in hr.NUMBERS if name not in hr.ORDINALS]
    )
    with cached(cleaning.clean) as clean_df:
        features_df = fit_features(clean_df).transform(clean_df)
        formatted_df = features_df.withColumns(
            {name: format_decimal(col(name)) for name in hr.ORDINALS}
        )
        selected_df = sql.select(
            formatted_df, [hr.EMPLOYEE_ID, hr.TARGET, *SCALED_COLUMNS, *ENCODED_COLUMNS]
        )
        df = write_table(with_survey_fields(selected_df), folder, "unencoded")

    reports = {
        "correlations": correlations(df, [*SCALED_COLUMNS, hr.TARGET]),
        "feature_tests": screen_features(
            df, [*SCALED_COLUMNS, *ENCODED_COLUMNS, *SURVEY_ANSWERS]
        ),
    }
    categorical_columns = [*ENCODED_COLUMNS, *SURVEY_TEXT_COLUMNS]
    encoder, scaler = run_in_parallel(
        spark,
        [
            lambda: OneHotEncoder.fit(df, categorical_columns),
            lambda: Scaler.fit(df, SCALED_COLUMNS),
        ],
    )
    stages = {
        "encoded": encoder.transform(df),
        "scaled": encoder.transform(scaler.transform(df)),
        "one_hot_mapping": encoder.mapping(spark),
    }
    tables, _ = run_in_parallel(
        spark,
        [
            lambda: write_tables(stages | reports, folder),
            lambda: _log_scaler(store, scaler),
        ],
    )
    return tables["scaled"], encoder


def _log_scaler(store: RunStore, scaler: Scaler) -> None:
    with store.new_run(hr.EXPERIMENT, "scaler") as run_id:
        scaler.save(store.spark, f"{store.folder_of(run_id)}/scaler.json")
        store.log_params(
            run_id,
            {"scaled_columns": scaler.columns, "n_scaled_columns": len(scaler.columns)},
        )
