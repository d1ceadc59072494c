"""Define engineered features, fit them on one DataFrame and apply them to others."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from stayscore.functions import sql
from stayscore.functions.bins import is_strictly_increasing
from stayscore.operators.lookup import Lookup
from stayscore.operators.order_statistics import QUARTILES, column_statistics
from stayscore.operators.schema import columns_of_type
from stayscore.operators.stacking import slot_name_sql, pad_slots
from stayscore.session import run_in_parallel, create_local_df
from stayscore.sources.storage import read_json, write_json, write_table

log = logging.getLogger(__name__)

_FITTED_STATISTIC_COLUMN = "_learned"

# A feature's fitted state: a lookup with one value per group, or a list of bin edges.
Statistic = Lookup | list[float | None]


@dataclass(frozen=True)
class Feature:
    """A derived column.

    ``rule`` receives the ``requires`` columns in order, with numeric columns cast to double and NaN replaced by
    null. If ``learn`` is set, the rule also receives the fitted statistic: the row's group value or the bin edges.
    Spark evaluates lazily, so a row-level error would only surface in a later job. Unless ``trusted`` is set,
    the rule is therefore evaluated over the full DataFrame once during fitting.
    """

    name: str
    requires: tuple[str, ...]
    rule: Callable[..., Column]
    learn: Callable[[DataFrame], Statistic] | None = None
    trusted: bool = False

    def add_to(self, df: DataFrame, statistic: Statistic | None) -> DataFrame:
        """Append the feature to ``df``."""
        numeric_columns = columns_of_type(df, NumericType)
        inputs = [
            expr(sql.number(name) if name in numeric_columns else sql.ident(name))
            for name in self.requires
        ]
        if isinstance(statistic, Lookup):
            return (
                statistic.attach(df)
                .withColumn(
                    self.name, self.rule(*inputs, col(_FITTED_STATISTIC_COLUMN))
                )
                .drop(_FITTED_STATISTIC_COLUMN)
            )
        statistic_args = [] if statistic is None else [statistic]
        return df.withColumn(self.name, self.rule(*inputs, *statistic_args))


def group_mean(df: DataFrame, key: str, value_expr: str) -> Lookup:
    """Compute the mean of ``value_expr`` per group. Unlike a window function, this does not shuffle the input rows."""
    return Lookup.of_few(
        df.groupBy(sql.ident(key)).agg(
            expr(f"avg({value_expr}) AS {_FITTED_STATISTIC_COLUMN}")
        ),
        key,
    )


def group_mode(df: DataFrame, key: str, column: str) -> Lookup:
    """Compute the mode of the numeric ``column`` per group, breaking ties by the smallest value."""
    counts_df = df.groupBy(sql.ident(key), expr(f"{sql.number(column)} AS _value")).agg(
        expr("count(*) AS _n")
    )
    mode_expr = expr(
        f"min(struct(_value IS NULL, -_n, _value))._value AS {_FITTED_STATISTIC_COLUMN}"
    )
    return Lookup.of_few(counts_df.groupBy(sql.ident(key)).agg(mode_expr), key)


def quartile_edges(df: DataFrame, column: str) -> list[float | None]:
    """Return bin edges: zero followed by the exact quartiles of ``column``."""
    edges = [
        0.0,
        *column_statistics(df, [column], QUARTILES)[column].quantiles.values(),
    ]
    if not is_strictly_increasing(edges):
        log.warning(
            "Binning of %s is skipped and gives null: its edges %s do not rise",
            column,
            edges,
        )
    return edges


@dataclass
class FeatureSet:
    """Features with their fitted statistics, and the reason for each skipped feature."""

    features: Sequence[Feature]
    statistics: dict[str, Statistic | None] = field(default_factory=dict)
    missing_columns: dict[str, list[str]] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[Feature]) -> FeatureSet:
        """Fit the features, recording and skipping any that lack an input column or, unless ``trusted``, fail.

        Features whose inputs are available are fitted in parallel, followed by the features that depend on them.
        """
        feature_set, pending = cls(features), list(features)
        while pending:
            transformed_df = feature_set.transform(df)
            ready = [
                feature
                for feature in pending
                if set(feature.requires) <= set(transformed_df.columns)
            ]
            if not ready:
                feature_set.missing_columns = {
                    blocked.name: sorted(
                        set(blocked.requires) - set(transformed_df.columns)
                    )
                    for blocked in pending
                }
                break
            results = run_in_parallel(
                df.sparkSession,
                [partial(_try_to_fit, feature, transformed_df) for feature in ready],
            )
            for feature, result in zip(ready, results):
                if isinstance(result, Exception):
                    feature_set.errors[feature.name] = (
                        f"{type(result).__name__}: {result}".splitlines()[0]
                    )
                else:
                    feature_set.statistics[feature.name] = result
            pending = [feature for feature in pending if feature not in ready]
        log.info(
            "Features added: %s; skipped: %s", feature_set.added, feature_set.skipped
        )
        return feature_set

    @property
    def added(self) -> list[str]:
        """The names of the fitted features, in declaration order."""
        return [
            feature.name for feature in self.features if feature.name in self.statistics
        ]

    @property
    def skipped(self) -> list[str]:
        """The names of the features that were not fitted."""
        return [
            feature.name
            for feature in self.features
            if feature.name not in self.statistics
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the fitted features. Each row's values are independent of the other rows in ``df``."""
        features_by_name = {feature.name: feature for feature in self.features}
        output_columns = list(dict.fromkeys([*df.columns, *self.added]))
        for name, statistic in self.statistics.items():
            df = features_by_name[name].add_to(df, statistic)
        return sql.select(df, output_columns)

    def report(self, df: DataFrame) -> DataFrame:
        """Report each feature's status, skip reason, and null and distinct counts in the transformed ``df``."""
        names = [feature.name for feature in self.features]
        is_applied = f"array_contains(CAST({sql.array(map(names.index, self.added))} AS array<int>), slot)"
        dtypes = dict(df.dtypes)

        def count_values(dtype: str) -> DataFrame:
            columns = [name for name in self.added if dtypes[name] == dtype]
            values_df = df.selectExpr(
                f"posexplode(array({', '.join(map(sql.ident, columns))})) AS (place, value)"
            )
            slot_expr = f"{sql.array(map(names.index, columns))}[place] AS slot"
            return (
                values_df.groupBy("place", "value")
                .count()
                .selectExpr(slot_expr, "value IS NULL AS is_null", "count")
            )

        empty_df = create_local_df(
            df.sparkSession, [], "slot int, is_null boolean, count bigint"
        )
        counts_df = reduce(
            DataFrame.union,
            map(count_values, {dtypes[name] for name in self.added}),
            empty_df,
        )
        return (
            pad_slots(counts_df, len(names))
            .groupBy("slot")
            .agg(
                expr("sum(IF(is_null, count, 0)) AS n_null"),
                expr("count_if(NOT is_null) AS n_distinct"),
            )
            .selectExpr(
                slot_name_sql(names, "feature"),
                f"{is_applied} AS applied",
                slot_name_sql(
                    ("|".join(self.missing_columns.get(name, ())) for name in names),
                    "missing_columns",
                ),
                slot_name_sql(map(self.errors.get, names), "error"),
                f"IF({is_applied}, n_null, NULL) AS n_null",
                f"IF({is_applied}, n_distinct, NULL) AS n_distinct",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted statistics: one table per group lookup, and a JSON file for the rest."""
        lookups = {
            name: statistic
            for name, statistic in self.statistics.items()
            if isinstance(statistic, Lookup)
        }
        run_in_parallel(
            spark,
            [
                partial(write_table, lookup.table, path, name)
                for name, lookup in lookups.items()
            ],
        )
        metadata = self.statistics | {
            name: {"key": lookup.key} for name, lookup in lookups.items()
        }
        write_json(spark, f"{path}/statistics.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[Feature]
    ) -> FeatureSet:
        """Load the statistics written by ``save`` for the same ``features``."""

        def load_statistic(name: str, entry: dict | list | None) -> Statistic | None:
            if isinstance(entry, dict):
                return Lookup.of_few(spark.read.parquet(f"{path}/{name}"), entry["key"])
            return entry

        metadata = read_json(spark, f"{path}/statistics.json")
        statistics = run_in_parallel(
            spark,
            [partial(load_statistic, name, entry) for name, entry in metadata.items()],
        )
        return cls(features, dict(zip(metadata, statistics)))


def _try_to_fit(feature: Feature, df: DataFrame) -> Statistic | Exception | None:
    """Return the fitted statistic, or the exception if fitting fails. Errors from trusted features are re-raised."""
    try:
        statistic = feature.learn(df) if feature.learn else None
        if not feature.trusted:
            sql.select(feature.add_to(df, statistic), [feature.name]).write.format(
                "noop"
            ).mode("append").save()
    except Exception as error:
        if feature.trusted:
            raise
        log.warning("Feature %s failed and is skipped: %s", feature.name, error)
        return error
    return statistic
