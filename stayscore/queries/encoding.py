"""Model preprocessing queries: encoding, scaling and splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.functions import sql
from stayscore.models.inputs import preprocess
from stayscore.operators.cleaning import with_target
from stayscore.operators.copies import drop_exact_duplicates
from stayscore.operators.encoding import LevelTable, OneHotEncoder, fit_sparse
from stayscore.operators.scaling import Scaler
from stayscore.operators.schema import classify_columns
from stayscore.operators.splitting import SPLIT, stratify, write_splits
from stayscore.plans.prepare import model_columns
from stayscore.session import resolve_output_folder, spread
from stayscore.sources.storage import write_tables
from stayscore.sources.tables import read_table

RESTORED_DECIMALS = 6


def one_hot_encode(
    spark: SparkSession, data_dir: str, sparse: bool = False, output: str | None = None
) -> DataFrame:
    """Return the names and indices of each employee's active one-hot columns. Writes the encoded table and mapping.

    The encoded table has one boolean column per level or, if ``sparse`` is set, a single column of level indices.
    """
    employees = read_table(spark, data_dir, "employees")
    encoder = (LevelTable if sparse else OneHotEncoder).fit(employees, hr.CATEGORIES)
    tables = {
        "employees": encoder.transform(spread(employees)),
        "mapping": encoder.mapping(spark),
    }
    write_tables(tables, resolve_output_folder(spark, "one-hot", output))
    width_expr = f"{encoder.width} AS n_columns"
    return encoder.transform_sparse(employees).selectExpr(
        hr.EMPLOYEE_ID, "indicators", "positions", width_expr
    )


def encode_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode requests with the HR sheet's levels, returning active indices and columns with unseen levels."""
    encode = fit_sparse(read_table(spark, data_dir, "employees"), hr.CATEGORIES)
    requests = drop_exact_duplicates(
        sql.select(
            read_table(spark, data_dir, "scoring_rows"), [hr.REQUEST_ID, *hr.CATEGORIES]
        )
    )
    return encode(requests).select(hr.REQUEST_ID, "positions", "unseen_columns")


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise the measures to zero mean and unit variance. Saves the scaler."""
    measures = sql.select(
        read_table(spark, data_dir, "employees"), [hr.EMPLOYEE_ID, *hr.MEASURES]
    )
    return Scaler.load(spark, _save_scaler(spark, data_dir, output)).transform(measures)


def reverse_scaling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale and then inverse-transform each request's measures using the saved scaler fitted on the HR sheet."""
    scaler = Scaler.load(spark, _save_scaler(spark, data_dir, output))
    requests = drop_exact_duplicates(
        sql.select(
            read_table(spark, data_dir, "scoring_rows"), [hr.REQUEST_ID, *hr.MEASURES]
        )
    )
    restored = scaler.restore(
        scaler.transform(requests, "scaled_").drop(*hr.MEASURES), "scaled_"
    )
    return sql.with_columns(
        restored, {name: f"round({name}, {RESTORED_DECIMALS})" for name in hr.MEASURES}
    )


def preprocess_model_inputs(
    spark: SparkSession, data_dir: str, input_columns: Sequence[str] | None = None
) -> DataFrame:
    """Preprocess each request's model inputs, optionally restricted to ``input_columns``.

    Numeric columns are standardised using the labelled requests, booleans become 0/1, and text is passed through.
    """
    scoring_rows = read_table(spark, data_dir, "scoring_rows")
    column_types = classify_columns(
        scoring_rows, model_columns(scoring_rows, survey=True, only=input_columns)
    )
    columns = [*column_types.numeric, *column_types.boolean, *column_types.text]
    labelled = sql.select(
        scoring_rows.where(f"{hr.TARGET} IN (0, 1)"),
        [hr.REQUEST_ID, *column_types.numeric],
    )
    requests = sql.select(scoring_rows, [hr.REQUEST_ID, *columns, hr.TARGET])
    return preprocess(
        drop_exact_duplicates(requests), columns, fit_on=drop_exact_duplicates(labelled)
    )


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign employees to 70/15/15 splits, stratified by class. Writes the three splits with all columns."""
    split_df = stratify(
        with_target(read_table(spark, data_dir, "employees")), hr.EMPLOYEE_ID
    )
    return write_splits(split_df, resolve_output_folder(spark, "split", output)).select(
        hr.EMPLOYEE_ID, hr.TARGET, SPLIT
    )


def _save_scaler(spark: SparkSession, data_dir: str, output: str | None) -> str:
    path = f"{resolve_output_folder(spark, 'scale', output)}/scaler.json"
    Scaler.fit(read_table(spark, data_dir, "employees"), hr.MEASURES).save(spark, path)
    return path
