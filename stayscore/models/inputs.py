"""Encode DataFrame columns as numeric model features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions import sql
from stayscore.hr import TARGET
from stayscore.operators.lookup import Lookup
from stayscore.operators.profiling import class_counts
from stayscore.operators.scaling import Scaler
from stayscore.operators.schema import ColumnKinds, classify_columns
from stayscore.operators.stacking import stack_texts
from stayscore.session import run_in_parallel, store
from stayscore.sources.storage import write_table

log = logging.getLogger(__name__)

# Pseudo-count that shrinks each level's positive rate towards the column's overall rate.
_SMOOTHING_ROWS = 50
# Effects are inlined in the query up to this many levels. Above it they come from lookup joins, with the same result.
_MAX_INLINE_LEVELS = 2_000


@dataclass(frozen=True)
class ModelInputs:
    """The numeric encoding of each column in ``schema``, fitted on the training data only.

    Numeric columns are standardised and booleans become 0 and 1. String columns are target encoded: a level's
    effect is its positive rate minus the column's overall rate. This lets a tree group levels with a single split
    and uses one feature where one-hot encoding would need dozens. Missing values and unseen levels encode as 0.
    The effect of every training level is stored in either ``level_effects`` or ``level_tables``.
    """

    schema: dict[str, str]
    scaler: Scaler
    level_effects: dict[str, dict[str, float]]
    level_tables: dict[str, Lookup] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ModelInputs:
        """Fit the encoding. Raise an error if a column is not numeric, boolean or string."""
        kinds = _reported_kinds(df, columns)
        scaler, effects = run_in_parallel(
            df.sparkSession,
            [
                lambda: Scaler.fit(df, kinds.numeric),
                lambda: _fit_level_effects(df, kinds.text),
            ],
        )
        dtypes = dict(df.dtypes)
        return cls({name: dtypes[name] for name in columns}, scaler, *effects)

    def save(self, path: str) -> dict:
        """Write the lookup tables under ``path`` and return the remaining state as a metadata dict."""
        for slot, lookup in enumerate(self.level_tables.values()):
            write_table(lookup.table, path, f"level_effects_{slot}")
        fitted_params = {
            "scaler": asdict(self.scaler),
            "level_effects": self.level_effects,
        }
        return {
            "schema": self.schema,
            **fitted_params,
            "level_tables": list(self.level_tables),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> ModelInputs:
        """Load the encoding from the lookup tables and metadata produced by ``save``."""
        lookups = {
            name: Lookup.of(spark.read.parquet(f"{path}/level_effects_{slot}"), name)
            for slot, name in enumerate(metadata.get("level_tables", ()))
        }
        return cls(
            metadata["schema"],
            Scaler(**metadata["scaler"]),
            metadata["level_effects"],
            lookups,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add any lookup columns required by ``encoded``."""
        for lookup in self.level_tables.values():
            df = lookup.attach(df)
        return df

    def encoded(self, name: str) -> str:
        """Return SQL for one encoded feature, which is never null. Call ``attach`` on the DataFrame first."""
        if name in self.scaler.means:
            return f"coalesce({self.scaler.scaled(name)}, 0D)"
        if name in self.level_tables:
            return f"coalesce({_effect_column_name(list(self.level_tables).index(name))}, 0D)"
        if name in self.level_effects:
            effects = self.level_effects[name].items()
            pairs = ", ".join(
                f"{sql.literal(level)}, {sql.double(effect)}"
                for level, effect in effects
            )
            return (
                f"coalesce(try_element_at(map({pairs}), {sql.ident(name)}), 0D)"
                if pairs
                else "0D"
            )
        return f"IF({sql.ident(name)}, 1D, 0D)"


def preprocess(df: DataFrame, columns: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Standardise the numeric ``columns`` with a scaler fitted on ``fit_on`` and cast boolean ones to 0 and 1.

    Strings and missing values pass through unchanged, for models that handle them natively.
    """
    kinds = _reported_kinds(df, columns)
    scaled_df = Scaler.fit(fit_on, kinds.numeric).transform(df)
    return sql.with_columns(
        scaled_df, {name: f"int({sql.ident(name)})" for name in kinds.boolean}
    )


def _reported_kinds(df: DataFrame, columns: Sequence[str]) -> ColumnKinds:
    kinds = classify_columns(df, columns)
    log.info("Numeric inputs: %s; boolean inputs: %s; text inputs: %s", *kinds)
    return kinds


def _fit_level_effects(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, dict[str, float]], dict[str, Lookup]]:
    if not columns:
        return {}, {}
    counts = class_counts(stack_texts(df, columns, [TARGET])).selectExpr(
        "slot", "value", "n_yes", "n_yes + n_no AS n"
    )
    count_rows = counts.orderBy("slot", "value").take(_MAX_INLINE_LEVELS + 1)
    if len(count_rows) > _MAX_INLINE_LEVELS:
        stored_counts = store(counts, "level-counts")
        tasks = [
            partial(_build_effect_lookup, stored_counts, slot, name)
            for slot, name in enumerate(columns)
        ]
        return {}, dict(zip(columns, run_in_parallel(df.sparkSession, tasks)))
    effects = {}
    for slot, name in enumerate(columns):
        levels = [row for row in count_rows if row.slot == slot]
        base_rate = sum(row.n_yes for row in levels) / max(
            sum(row.n for row in levels), 1
        )
        effects[name] = {
            row.value: (row.n_yes - row.n * base_rate) / (row.n + _SMOOTHING_ROWS)
            for row in levels
        }
    return effects, {}


def _build_effect_lookup(counts: DataFrame, slot: int, name: str) -> Lookup:
    levels_df = counts.where(f"slot = {slot}")
    base_rate = levels_df.selectExpr("try_divide(sum(n_yes), sum(n))").first()[0]
    effect_expr = f"(n_yes - n * {sql.double(base_rate)}) / (n + {_SMOOTHING_ROWS}) AS {_effect_column_name(slot)}"
    return Lookup.of(
        levels_df.selectExpr(f"value AS {sql.ident(name)}", effect_expr), name
    )


def _effect_column_name(slot: int) -> str:
    return f"_level_effect_{slot}"
