"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from stayscore.functions import sql
from stayscore.session import store

# Expected number of sampled rows per ``rows_per_task`` input rows.
_SAMPLES_PER_TASK = 20
# Caps the broadcast size (12 bytes per key). Any key past the cap has less than 1/100,000 of the rows.
_MAX_KEYS = 100_000
_MAX_SALTS = 10_000


def row_salt_sql(df: DataFrame, num_salts: str | int) -> str:
    """Build SQL for a salt from 1 to ``num_salts``. Hashes the row and its partition ID, so duplicates spread too."""
    hash_columns = ", ".join(
        sql.ident(column) for column, dtype in df.dtypes if "map<" not in dtype
    )
    return f"1 + int(pmod(xxhash64(spark_partition_id(), {hash_columns}), {num_salts}))"


@dataclass(frozen=True)
class HotKeys:
    """Hashes and salt counts for the frequent values of ``key``. These affect load balancing only, not results."""

    table: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str, rows_per_task: int) -> HotKeys:
        """Estimate from a sample which keys have more than ``rows_per_task`` rows, treating null as a regular key."""
        sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        hot_keys_df = (
            df.sample(sample_fraction, seed=0)
            .groupBy(xxhash64(sql.ident(key)).alias("hash"))
            .agg(
                expr(
                    f"int(least(ceil(count(*) / {sample_fraction * rows_per_task}), {_MAX_SALTS})) AS salts"
                )
            )
            .where("salts > 1")
        )
        return cls(
            store(hot_keys_df.orderBy(desc("salts")).limit(_MAX_KEYS), "hot-keys"), key
        )

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add ``salt_col``, computed by ``row_salt_sql`` for hot keys and set to 0 for all other keys."""
        joined_df, num_salts_col = self._marked(df)
        return joined_df.selectExpr(
            *map(sql.ident, df.columns),
            f"coalesce({row_salt_sql(df, num_salts_col)}, 0) AS {salt_col}",
        )

    def repeat(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value that ``deal`` can assign to its key."""
        joined_df, num_salts_col = self._marked(df)
        salt_expr = f"explode(coalesce(sequence(1, {num_salts_col}), array(0)))"
        return joined_df.selectExpr(
            *map(sql.ident, df.columns), f"{salt_expr} AS {salt_col}"
        )

    def _marked(self, df: DataFrame) -> tuple[DataFrame, str]:
        hash_col = sql.unique_column_name("_hot_key", df)
        num_salts_col = sql.unique_column_name("_salts", df)
        join_condition = xxhash64(sql.ident(self.key)) == col(hash_col)
        return (
            df.join(
                broadcast(self.table.toDF(hash_col, num_salts_col)),
                join_condition,
                "left",
            ),
            num_salts_col,
        )
