"""Schema validation and column selection helpers that do not read any rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from stayscore.functions import sql


class ColumnKinds(NamedTuple):
    """Column names grouped by feature type."""

    numeric: list[str]
    boolean: list[str]
    text: list[str]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing the required columns that are missing."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"Missing required columns: {', '.join(missing_columns)}")
    return df


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns with the given Spark types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def classify_columns(df: DataFrame, columns: Sequence[str]) -> ColumnKinds:
    """Classify ``columns`` as numeric, boolean or text. Raise if any column has an unsupported type."""
    schema = require_columns(df, columns).schema
    supported_types = (NumericType, BooleanType, StringType)
    unsupported_columns = [
        name
        for name in columns
        if not isinstance(schema[name].dataType, supported_types)
    ]
    if unsupported_columns:
        raise TypeError(
            f"Columns are neither numeric, boolean nor text: {', '.join(unsupported_columns)}"
        )
    return ColumnKinds(
        *(
            [name for name in columns if isinstance(schema[name].dataType, dtype)]
            for dtype in supported_types
        )
    )


def missing_conditions(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Build a SQL condition for each column that is true when its value is null or NaN."""
    float_columns = set(columns_of_type(df, DoubleType, FloatType))
    return {
        name: f"{sql.number(name) if name in float_columns else sql.ident(name)} IS NULL"
        for name in columns
    }
