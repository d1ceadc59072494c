"""Skew-resistant left joins to a lookup table of any size with one row per join key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stayscore.functions import sql
from stayscore.operators.hot_keys import HotKeys, row_salt_sql
from stayscore.session import create_local_df, materialize_with_metrics

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

_FEW_ROWS = 1_024
_STREAM_SALTS = 16


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with a unique join ``key``. Its measured size determines whether it is broadcast."""

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(
        cls, table: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS
    ) -> Lookup:
        """Materialise ``table`` to shared storage, checking in the same pass if it is small enough to broadcast."""
        materialized_df, metrics = materialize_with_metrics(
            table, "lookup", bytes=f"sum({_row_size_sql(table)})"
        )
        return cls(
            materialized_df,
            key,
            metrics["rows"] <= max_rows and metrics["bytes"] <= MAX_BROADCAST_BYTES,
        )

    @classmethod
    def of_few(cls, table: DataFrame, key: str) -> Lookup:
        """Collect a small table into memory without writing it to storage, falling back to ``of`` if it is too large.

        Oversized rows are replaced with null on the executors, which bounds the collected bytes as well as rows.
        """
        bounded_row_expr = f"IF({_row_size_sql(table)} <= {MAX_BROADCAST_BYTES // _FEW_ROWS}, struct(*), NULL) AS row"
        head = table.limit(_FEW_ROWS).selectExpr(bounded_row_expr).toArrow()["row"]
        if len(head) == _FEW_ROWS or head.null_count:
            return cls.of(table, key)
        return cls(
            create_local_df(
                table.sparkSession,
                (row.values() for row in head.to_pylist()),
                table.schema,
            ),
            key,
            True,
        )

    def attach(self, rows: DataFrame, rows_per_task: int = 20_000) -> DataFrame:
        """Left join the lookup columns onto ``rows``. They are null where the join key is null or unmatched."""
        lookup_columns = [name for name in self.table.columns if name != self.key]
        if self.is_small:
            joined_df = rows.join(broadcast(self.table), self.key, "left")
        elif rows.isStreaming:
            joined_df = self._evenly_salted_join(rows)
        else:
            joined_df = self._salted_join(rows, rows_per_task)
        return sql.select(joined_df, [*rows.columns, *lookup_columns])

    def _salted_join(self, rows: DataFrame, rows_per_task: int) -> DataFrame:
        """Join after salting the hot keys (including null) and replicating their lookup rows once per salt."""
        hot_keys = HotKeys.of(rows, self.key, rows_per_task)
        salt_col = sql.unique_column_name("_salt", rows, self.table)
        return hot_keys.deal(rows, salt_col).join(
            hot_keys.repeat(self.table, salt_col), [self.key, salt_col], "left"
        )

    def _evenly_salted_join(self, rows: DataFrame) -> DataFrame:
        """Join after salting every key and replicating the whole table, as a stream's hot keys are unknown upfront."""
        salt_col = sql.unique_column_name("_salt", rows, self.table)
        replicated_df = self.table.withColumn(
            salt_col, expr(f"explode(sequence(1, {_STREAM_SALTS}))")
        )
        return rows.withColumn(salt_col, expr(row_salt_sql(rows, _STREAM_SALTS))).join(
            replicated_df, [self.key, salt_col], "left"
        )


def _row_size_sql(table: DataFrame) -> str:
    return " + ".join(
        _value_size_sql(sql.ident(field.name), field.dataType) for field in table.schema
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build SQL that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _value_size_sql(f"{value}.{sql.ident(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType | MapType):
        return f"8L + coalesce(octet_length(to_json({value})), 0)"
    return (
        f"8L + coalesce(octet_length({value}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8L"
    )
