"""Unpivot a table to long format, so that one aggregation covers any number of columns.

Columns are identified by their position, ``slot``: an integer is far cheaper to hash and shuffle
than a name, and it indexes directly into an array of per-column constants.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from stayscore.functions import sql


def stack(
    df: DataFrame, expressions: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the SQL expressions into rows of ``id_columns``, ``slot`` and ``value``, dropping null values."""
    explode_expr = f"posexplode(array({', '.join(expressions)})) AS (slot, value)"
    return df.selectExpr(*map(sql.ident, id_columns), explode_expr).where(
        "value IS NOT NULL"
    )


def stack_numbers(
    df: DataFrame, columns: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, dropping null and NaN values."""
    return stack(df, map(sql.number, columns), id_columns)


def stack_texts(
    df: DataFrame, columns: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns, dropping null values."""
    return stack(df, map(sql.ident, columns), id_columns)


def pad_slots(stacked_df: DataFrame, n_slots: int) -> DataFrame:
    """Append a null-padded row per slot, so that columns with no values still appear in grouped results."""
    slots_df = stacked_df.sparkSession.range(n_slots, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return stacked_df.unionByName(slots_df, allowMissingColumns=True)


def per_slot(values: Iterable[float | None]) -> str:
    """Return a SQL expression that indexes ``values`` by the row's slot."""
    return f"array({', '.join(map(sql.double, values))})[slot]"


def slot_name_sql(columns: Iterable[str | None], alias: str = "column_name") -> str:
    """Return a SQL expression that maps the row's slot to its column name."""
    return f"{sql.string_array(columns)}[slot] AS {alias}"
