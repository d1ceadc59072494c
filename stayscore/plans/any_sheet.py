"""Preparation job for sheets with an arbitrary schema: columns are handled by inferred type rather than by name."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import NumericType

from stayscore import hr
from stayscore.functions import sql
from stayscore.functions.numbers import PLAIN_DECIMAL, has_quote, repair_quoted_number
from stayscore.operators.cleaning import (
    MAX_MISSING_FRACTION,
    filter_by_rules,
    with_target,
)
from stayscore.operators.encoding import OneHotEncoder, free_name
from stayscore.operators.features import FeatureSet
from stayscore.operators.imputation import Imputer
from stayscore.operators.lookup import Lookup
from stayscore.operators.outliers import OutlierLimits
from stayscore.operators.profiling import key_uniqueness
from stayscore.operators.schema import columns_of_type
from stayscore.operators.splitting import SPLIT, stratify, write_splits
from stayscore.plans.cleaning import ELIGIBILITY, REPORT_DATA, row_rules
from stayscore.plans.hr_features import (
    STANDARD_FEATURES,
    SURVEY_ANSWERS,
    with_survey_fields,
)
from stayscore.plans.prepare import SURVEY_TEXT_COLUMNS
from stayscore.session import (
    MAX_CONCURRENT_ACTIONS,
    run_in_parallel,
    new_scratch_path,
    store,
)
from stayscore.sources.exports import parse_valid_lines_with_all_columns
from stayscore.sources.storage import JsonSerializable, read_if_present, write_table
from stayscore.sources.tables import SHEET_COLUMNS, read_any_sheet, snake_case

log = logging.getLogger(__name__)

# Unique row identifier in every table this job writes.
ROW_KEY = "row_key"
REPORT = "columns.json"

_EXPORTED_NUMBER_PATTERN = rf"{PLAIN_DECIMAL}(?:[eE][+-]?[0-9]++)?"
_REQUIRED_NUMERIC_COLUMNS = ("age", hr.TENURE, *hr.TENURE_SPANS)
_CELLS_SCHEMA = """file_id bigint, line_no int, column_name string, sheet_id bigint, split string, target int,
            number_value double, text_value string"""


@dataclass(frozen=True)
class SheetReport(JsonSerializable):
    """Summary of how a sheet's columns were handled. The sheet is rejected if ``lacking`` is not empty."""

    lacking: list[str]
    dropped: list[str]
    repaired: list[str]
    numeric: list[str]
    text: list[str]
    added_features: list[str] = field(default_factory=list)
    skipped_features: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class PreparedSheet:
    """Cleaned, unencoded ``rows`` with features and split; ``columns`` maps column names to source headers."""

    rows: DataFrame
    columns: dict[str, str]


class RejectedSheetError(ValueError):
    """Raised when a column required to validate the sheet's rows is missing or unusable."""


def prepare_sheet_from_path(
    spark: SparkSession, path: str, folder: str, seed: int = hr.SEED
) -> PreparedSheet:
    """Run ``prepare_sheet`` on a CSV or Parquet input. Known headers may be in camel case.

    Numbers may use scientific notation, and ``NaN`` is treated as missing. The row key is the employee id if that
    column is unique, and otherwise a surrogate key based on input order.
    """
    raw_df = read_any_sheet(spark, path)
    headers = [
        snake_case(name) if snake_case(name) in SHEET_COLUMNS else name
        for name in raw_df.columns
    ]
    aliases = {header: f"cell_{headers.index(header)}" for header in headers}
    df = raw_df.toDF(*(f"cell_{index}" for index in range(len(headers)))).replace(
        "NaN", None
    )
    has_unique_ids = (
        hr.EMPLOYEE_ID in aliases
        and key_uniqueness(df, aliases[hr.EMPLOYEE_ID]).first().is_unique
    )
    key = (
        col(aliases[hr.EMPLOYEE_ID]).cast("string")
        if has_unique_ids
        else monotonically_increasing_id()
    )
    return prepare_sheet(
        store(df.withColumn(ROW_KEY, key), "sheet"),
        aliases,
        folder,
        seed,
        _EXPORTED_NUMBER_PATTERN,
    )


def prepare_deliveries(
    files_df: DataFrame, folder: str, seed: int = hr.SEED
) -> DataFrame:
    """Prepare delivered CSV files, combining the valid lines of files with the same header names into one sheet.

    Each sheet is written to ``<folder>/sheet_id=<its smallest file id>``. A rejected sheet writes only its report and
    does not fail the others. Returns one row per retained line and column. Lines are first staged in a table
    partitioned by sheet, so each sheet scans only its own partition.
    """
    spark = files_df.sparkSession
    scratch = new_scratch_path(files_df.sparkSession, "deliveries")
    lines_df = store(parse_valid_lines_with_all_columns(files_df), "lines")
    sheet_lookup = Lookup.of(
        lines_df.groupBy("names").agg(F.min("file_id").alias("sheet_id")), "names"
    )
    keyed_df = sheet_lookup.attach(lines_df).selectExpr(
        f"struct(file_id, line_no) AS {ROW_KEY}", "cells", "sheet_id"
    )
    write_table(
        keyed_df.hint("rebalance", "sheet_id"),
        scratch,
        "lines",
        partition_by=["sheet_id"],
    )

    def process_sheet(sheet: Row) -> None:
        partition = f"sheet_id={sheet.sheet_id}"
        df = spark.read.schema(keyed_df.drop("sheet_id").schema).parquet(
            f"{scratch}/lines/{partition}"
        )
        exprs = {name: f"cells[{index}]" for index, name in enumerate(sheet.names)}
        try:
            write_table(
                _to_long_format(
                    prepare_sheet(df, exprs, f"{folder}/{partition}", seed)
                ),
                f"{scratch}/cells",
                partition,
            )
        except RejectedSheetError as error:
            log.warning("Sheet %d is rejected. %s", sheet.sheet_id, error)

    pending_sheets = sheet_lookup.table.toLocalIterator()
    while batch := list(islice(pending_sheets, MAX_CONCURRENT_ACTIONS)):
        run_in_parallel(spark, [partial(process_sheet, sheet) for sheet in batch])
    output_columns = [column.split()[0] for column in _CELLS_SCHEMA.split(",")]
    return read_if_present(spark, f"{scratch}/cells", _CELLS_SCHEMA).select(
        *output_columns
    )


def prepare_sheet(
    df: DataFrame,
    exprs: Mapping[str, str],
    folder: str,
    seed: int = hr.SEED,
    number_pattern: str = PLAIN_DECIMAL,
) -> PreparedSheet:
    """Clean, featurize, encode and split rows with a unique ``ROW_KEY``; ``exprs`` maps headers to SQL expressions.

    The employee id and columns that are more than half null are dropped. A column is numeric if all its values match
    ``number_pattern``, or if any contains a quote character, in which case it is repaired; the rest are text. All
    columns are imputed, and all numeric columns are checked for outliers. A standard feature is added if its input
    columns are present with their expected types.

    Writes ``columns.json`` (a ``SheetReport``), ``report_pre``, ``report_post`` and ``sets`` to ``folder``. A header
    that collides with another name gets a suffix such as ``#2``.
    """
    spark = df.sparkSession
    aliases = _resolve_column_names(exprs)
    raw_df = df.selectExpr(
        ROW_KEY,
        *(f"{exprs[header]} AS {sql.ident(name)}" for header, name in aliases.items()),
    )
    typed_df, report = _profile_and_select_columns(raw_df, aliases, number_pattern)
    if report.lacking:
        report.save(spark, f"{folder}/{REPORT}")
        raise RejectedSheetError(
            f"Missing or unusable columns: {', '.join(report.lacking)}"
        )

    numeric, text = (
        [aliases[header] for header in headers]
        for headers in (report.numeric, report.text)
    )
    imputed_df = Imputer.fit(typed_df, [*numeric, *text, hr.LABEL]).transform(typed_df)
    eligible_df = write_table(
        filter_by_rules(with_target(imputed_df).drop(hr.LABEL), ELIGIBILITY),
        folder,
        REPORT_DATA["pre"],
    )
    clean_df = filter_by_rules(
        eligible_df, row_rules(OutlierLimits.fit(eligible_df, numeric))
    )

    usable = set(numeric).intersection(hr.NUMBERS) | set(text).intersection(
        hr.CATEGORIES
    )
    features = FeatureSet.fit(
        clean_df,
        [feature for feature in STANDARD_FEATURES if set(feature.requires) <= usable],
    )
    skipped = [
        feature.name
        for feature in STANDARD_FEATURES
        if feature.name not in features.added
    ]
    replaced = {hr.TARGET, *features.added}
    source_columns = {
        aliases[header]: header
        for header in (*report.numeric, *report.text)
        if header not in replaced
    }
    columns = source_columns | dict(zip(features.added, features.added))
    features_df = sql.select(
        features.transform(clean_df), [ROW_KEY, hr.TARGET, *columns]
    )
    features_df = with_survey_fields(
        write_table(features_df, folder, REPORT_DATA["post"]), ROW_KEY, seed
    )

    categorical = [
        *(
            name
            for name, dtype in features_df.dtypes
            if dtype == "string" and name in columns
        ),
        *SURVEY_TEXT_COLUMNS,
    ]
    split_df = stratify(features_df, ROW_KEY, seed=seed)
    write_splits(
        split_df, folder, widen=OneHotEncoder.fit(split_df, categorical).transform
    )
    report = replace(report, added_features=features.added, skipped_features=skipped)
    report.save(spark, f"{folder}/{REPORT}")
    log.info("Prepared %s: %s", folder, report)
    return PreparedSheet(split_df, columns)


def _resolve_column_names(headers: Sequence[str]) -> dict[str, str]:
    """Map headers to unique column names that avoid the job's reserved names. Expected headers are unchanged."""
    reserved = (
        ROW_KEY,
        hr.TARGET,
        SPLIT,
        "",
        "_learned",
        *SURVEY_ANSWERS,
        *(feature.name for feature in STANDARD_FEATURES),
    )
    used_names = {*SHEET_COLUMNS, *reserved}
    aliases = {}
    for header in headers:
        aliases[header] = (
            header if header in SHEET_COLUMNS else free_name(header, used_names)
        )
        used_names.add(aliases[header].casefold())
    return aliases


def _profile_and_select_columns(
    df: DataFrame, aliases: Mapping[str, str], number_pattern: str
) -> tuple[DataFrame, SheetReport]:
    """Profile all columns in one scan; return the retained columns as doubles or strings, and a report by header."""
    numeric_typed = set(columns_of_type(df, NumericType)) - {hr.LABEL}
    pattern_sql = sql.literal(rf"\A{number_pattern}\z")
    exprs = {
        name: (
            sql.number(name) if name in numeric_typed else f"string({sql.ident(name)})"
        )
        for name in df.columns[1:]
    }

    def build_profile_sql(name: str) -> str:
        text_expr = "''" if name in numeric_typed else exprs[name]
        is_non_numeric = (
            "false" if name in numeric_typed else f"{text_expr} NOT RLIKE {pattern_sql}"
        )
        return f"""struct(count(*) - count({exprs[name]}) > {MAX_MISSING_FRACTION} * count(*) AS sparse,
                          count_if({has_quote(text_expr)}) > 0 AS quoted, count_if({is_non_numeric}) > 0 AS wordy)"""

    profiles = dict(
        zip(aliases, df.selectExpr(*map(build_profile_sql, aliases.values())).first())
    )
    dropped = [
        header
        for header, profile in profiles.items()
        if profile.sparse or header == hr.EMPLOYEE_ID
    ]
    retained = [header for header in profiles if header not in (*dropped, hr.LABEL)]
    repaired = [header for header in retained if profiles[header].quoted]
    numeric = [
        header
        for header in retained
        if header in repaired or not profiles[header].wordy
    ]
    text = [header for header in retained if header not in numeric]
    usable = {*numeric, *({hr.LABEL}.intersection(profiles).difference(dropped))}
    missing = [
        header
        for header in (hr.LABEL, *_REQUIRED_NUMERIC_COLUMNS)
        if header not in usable
    ]

    numeric_casts = {
        aliases[header]: col(sql.ident(aliases[header])).cast("double")
        for header in numeric
    }
    numeric_casts |= {
        aliases[header]: repair_quoted_number(aliases[header]) for header in repaired
    }
    typed_df = sql.with_columns(df, exprs).withColumns(numeric_casts)
    output_columns = [name for header, name in aliases.items() if header not in dropped]
    return sql.select(typed_df, [ROW_KEY, *output_columns]), SheetReport(
        missing, dropped, repaired, numeric, text
    )


def _to_long_format(sheet: PreparedSheet) -> DataFrame:
    dtypes = dict(sheet.rows.dtypes)

    def build_cell_sql(name: str, header: str) -> str:
        number, text = (
            ("NULL", sql.ident(name))
            if dtypes[name] == "string"
            else (sql.ident(name), "NULL")
        )
        return f"{sql.literal(header)} AS column_name, double({number}) AS number_value, string({text}) AS text_value"

    cell_structs = ", ".join(
        f"struct({build_cell_sql(name, header)})"
        for name, header in sheet.columns.items()
    )
    return sheet.rows.selectExpr(
        f"{ROW_KEY}.*", SPLIT, hr.TARGET, f"inline(array({cell_structs}))"
    )
