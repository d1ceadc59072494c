"""One-hot encoding of string columns, in wide (named boolean columns) or sparse (indicator indices) format."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions import sql
from stayscore.operators.lookup import Lookup
from stayscore.operators.running_totals import positions
from stayscore.operators.stacking import slot_name_sql, stack_texts
from stayscore.session import truncate_lineage, create_local_df
from stayscore.sources.storage import JsonSerializable

# Every level becomes a column. Spark cannot plan a wider table, so levels beyond this limit are not collected.
MAX_INDICATORS = 100_000
# Up to this many levels, the sparse encoding is inlined in the query. Above it, a lookup join gives the same result.
_MAX_INLINE_LEVELS = 10_000


class TooManyLevelsError(ValueError):
    """Raised when the number of levels exceeds the limit on one-hot columns."""


class Indicator(NamedTuple):
    """A one-hot column. ``name`` is ``<column>_<level>``; ``stored_as`` is its name in the wide table."""

    position: int
    column: str
    level: str
    name: str
    stored_as: str


@dataclass(frozen=True)
class OneHotEncoder(JsonSerializable):
    """A fitted encoder holding each encoded column's levels, in code point order, and the passthrough column names.

    Levels are case-sensitive, but Spark resolves column names case-insensitively. When two names collide,
    as for ``Male`` and ``male``, the later one is stored with the suffix ``#2``.
    """

    levels: dict[str, list[str]]
    other_columns: list[str]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_indicators: int = MAX_INDICATORS
    ) -> OneHotEncoder:
        """Fit on all non-null levels. Raise instead of truncating if there are more than ``max_indicators``."""
        level_rows = stack_texts(df, columns).distinct().take(max_indicators + 1)
        if len(level_rows) > max_indicators:
            raise TooManyLevelsError(
                f"More than {max_indicators} levels in {', '.join(columns)}; is one of them free text?"
            )
        levels = {
            name: sorted(row.value for row in level_rows if row.slot == slot)
            for slot, name in enumerate(columns)
        }
        return cls(levels, [name for name in df.columns if name not in levels])

    @cached_property
    def indicators(self) -> list[Indicator]:
        """The one-hot columns, ordered by input column and then by level."""
        used_names = {name.casefold() for name in self.other_columns}
        indicators = []
        for column, levels in self.levels.items():
            for level in levels:
                name = f"{column}_{level}"
                stored_as = free_name(name, used_names)
                used_names.add(stored_as.casefold())
                indicators.append(
                    Indicator(len(indicators), column, level, name, stored_as)
                )
        return indicators

    @property
    def width(self) -> int:
        """The number of one-hot columns."""
        return len(self.indicators)

    @property
    def groups(self) -> list[list[str]]:
        """The indicator names in the wide table, grouped by input column."""
        return [
            [
                indicator.stored_as
                for indicator in self.indicators
                if indicator.column == column
            ]
            for column in self.levels
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns present in ``df`` with indicators. Null and unseen levels encode as all false."""
        available_columns = set(df.columns)
        indicator_exprs = [
            f"{sql.ident(indicator.column)} <=> {sql.literal(indicator.level)} AS {sql.ident(indicator.stored_as)}"
            for indicator in self.indicators
            if indicator.column in available_columns
        ]
        return df.selectExpr(
            *(sql.ident(name) for name in df.columns if name not in self.levels),
            *indicator_exprs,
        )

    def transform_sparse(self, df: DataFrame) -> DataFrame:
        """Encode each row in sparse format, without adding a column per level.

        Adds the names (``indicators``) and ``positions`` of the row's active indicators, and the ``unseen_columns``
        whose level was not seen during fitting, each as a ``|``-delimited string.
        """
        index_columns = {
            column: f"_rank_{slot}" for slot, column in enumerate(self.levels)
        }
        index_exprs = [
            f"int(array_position({sql.string_array(levels)}, {sql.ident(column)}) - 1) AS {index_columns[column]}"
            for column, levels in self.levels.items()
        ]

        def concat_active_sql(formatter: Callable[[Indicator], str]) -> str:
            labels = {
                column: [
                    formatter(ind) for ind in self.indicators if ind.column == column
                ]
                for column in index_columns
            }
            parts = ", ".join(
                f"get({sql.string_array(labels[column])}, {index})"
                for column, index in index_columns.items()
            )
            return f"concat_ws('|', {parts})"

        return df.selectExpr("*", *index_exprs).selectExpr(
            *map(sql.ident, df.columns),
            f"{concat_active_sql(lambda indicator: indicator.name)} AS indicators",
            f"{concat_active_sql(lambda indicator: str(indicator.position))} AS positions",
            f"{sql.concat_matching_names({column: f'{index} < 0' for column, index in index_columns.items()})} AS unseen_columns",
        )

    def true_indicators(self, columns: Sequence[str]) -> str:
        """Build SQL over the wide table that lists the sorted names of a row's active indicators for ``columns``."""
        name_pairs = sorted(
            (ind.name, ind.stored_as)
            for ind in self.indicators
            if ind.column in columns
        )
        return sql.concat_matching_names(
            {name: sql.ident(stored_as) for name, stored_as in name_pairs}
        )

    def mapping(self, spark: SparkSession) -> DataFrame:
        """Return the level-to-indicator mapping as a DataFrame."""
        schema = "position int, column_name string, level string, indicator string, stored_as string"
        return create_local_df(spark, self.indicators, schema).coalesce(1)


@dataclass(frozen=True)
class LevelTable:
    """A one-hot encoder with no limit on ``width``. Rows are encoded by joining to a lookup table of indexed levels."""

    columns: Sequence[str]
    levels: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LevelTable:
        """Index all non-null levels in the same order as ``OneHotEncoder``."""
        indexed_df = positions(
            stack_texts(df, columns).distinct(), [], ["slot", "value"], "place"
        )
        levels_df = truncate_lineage(
            indexed_df.selectExpr(
                "place - 1 AS position", slot_name_sql(columns), "value AS level"
            )
        )
        return cls(columns, levels_df, levels_df.count())

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with the ``|``-delimited ``positions`` of each row's active indicators."""
        return self.transform_sparse(df).drop(
            *self.columns, "indicators", "unseen_columns"
        )

    def transform_sparse(self, df: DataFrame) -> DataFrame:
        """Add the same three columns as ``OneHotEncoder.transform_sparse``."""
        joined_df = df
        name_exprs = []
        position_exprs = []
        unseen_conditions = {}
        for slot, column in enumerate(self.columns):
            level = sql.ident(column)
            position = f"_position_{slot}"
            levels_df = self.levels.where(f"column_name = {sql.literal(column)}")
            joined_df = Lookup.of(
                levels_df.selectExpr(f"level AS {level}", f"position AS {position}"),
                column,
            ).attach(joined_df)
            name_exprs.append(
                f"IF({position} IS NULL, NULL, {sql.literal(column + '_')} || {level})"
            )
            position_exprs.append(f"string({position})")
            unseen_conditions[column] = f"{level} IS NOT NULL AND {position} IS NULL"
        return joined_df.selectExpr(
            *map(sql.ident, df.columns),
            f"concat_ws('|', {', '.join(name_exprs)}) AS indicators",
            f"concat_ws('|', {', '.join(position_exprs)}) AS positions",
            f"{sql.concat_matching_names(unseen_conditions)} AS unseen_columns",
        )

    def mapping(self, _spark: SparkSession) -> DataFrame:
        """Return the level-to-indicator mapping as a DataFrame."""
        return self.levels.selectExpr("*", "column_name || '_' || level AS indicator")


def fit_sparse(
    df: DataFrame, columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Fit an encoder of any cardinality and return its ``transform_sparse``, avoiding joins at low cardinality."""
    try:
        return OneHotEncoder.fit(df, columns, _MAX_INLINE_LEVELS).transform_sparse
    except TooManyLevelsError:
        return LevelTable.fit(df, columns).transform_sparse


def free_name(name: str, used_names: set[str]) -> str:
    """Return a safe, unique column name, adding a suffix like ``#2`` if its case-folded form is in ``used_names``."""
    # Spark applies variable substitution to "${...}", even inside a quoted column name.
    safe_name = name.replace("${", "$ {")
    candidates = (
        safe_name if suffix == 1 else f"{safe_name}#{suffix}" for suffix in count(1)
    )
    return next(
        candidate for candidate in candidates if candidate.casefold() not in used_names
    )
