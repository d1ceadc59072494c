"""A classifier with its preprocessing: scoring rows, saving and loading."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, exp, least, lit

from stayscore.functions import sql
from stayscore.hr import PROBABILITY
from stayscore.models import kernels
from stayscore.models.ensemble import TreeEnsemble
from stayscore.models.inputs import ModelInputs
from stayscore.operators.schema import require_columns
from stayscore.sources.storage import read_json, write_json, write_table
from stayscore.sources.tables import TABLES, to_ddl

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

# Models within these limits are compiled to SQL. Larger ones generate code that is too long for the JIT compiler.
_MAX_COMPILED_FEATURES = 24
_MAX_COMPILED_TREES = 48
_MAX_COMPILED_NODES = 1_024
_MAX_COMPILED_NODES_PER_TREE = 127

METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Model:
    """A tree ensemble and its feature encoding. Without ``inputs``, the trees use the raw columns."""

    ensemble: TreeEnsemble
    inputs: ModelInputs | None = None

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the positive-class probability. Rows are scored independently, so streaming DataFrames are supported."""
        prepared_df = self.readable(df)
        if self._is_compact():
            feature_exprs = {
                f"_input_{index}": expr
                for index, expr in enumerate(self.feature_values())
            }
            prepared_df = sql.with_columns(prepared_df, feature_exprs)
            probability = self._link(
                F.expr(_leaf_sum_sql(self.ensemble.nodes, list(feature_exprs)))
            )
        else:
            probability = self.probability_in_batches()
        return sql.select(
            prepared_df.withColumn(output_col, probability),
            dict.fromkeys([*df.columns, output_col]),
        )

    def readable(self, df: DataFrame) -> DataFrame:
        """Add the lookup columns needed by the expressions below. Raise an error if a feature column is missing."""
        require_columns(df, self.ensemble.features)
        return (
            self.inputs.attach(require_columns(df, self.inputs.level_tables))
            if self.inputs
            else df
        )

    def probability_in_batches(self) -> Column:
        """Compute the probability with an Arrow UDF, which needs no compilation regardless of model size."""
        nodes = self.ensemble.nodes
        return self._link(
            self.map_batches(
                lambda batch: pa.array(kernels.leaf_sums(nodes, batch)), "double"
            )
        )

    def feature_values(self) -> list[str]:
        """Return a SQL expression for each tree input as a double; null represents a missing value."""
        if self.inputs:
            return [self.inputs.encoded(name) for name in self.ensemble.features]
        levels = self.ensemble.categories
        return [
            (
                f"double(array_position({sql.array(levels[name])}, {sql.ident(name)}))"
                if name in levels
                else sql.number(name)
            )
            for name in self.ensemble.features
        ]

    def feature_array(self) -> Column:
        """Assemble the ``feature_values`` into a single array column."""
        return F.expr(
            f"CAST(array({', '.join(self.feature_values())}) AS array<double>)"
        )

    def map_batches(
        self, kernel: Callable[[np.ndarray], pa.Array], return_type: str
    ) -> Column:
        """Return a column computed by applying ``kernel`` to the feature matrix of each Arrow batch."""

        @arrow_udf(return_type)
        def apply(rows: pa.Array) -> pa.Array:
            return kernel(kernels.to_feature_batch(rows))

        return apply(self.feature_array())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, preprocessing and input schema. The metadata file is written last as a completion marker."""
        write_table(self.ensemble.to_trees(spark, "model"), path, "trees")
        metadata = {
            "logistic": self.ensemble.logistic,
            "inputs": self.inputs and self.inputs.save(path),
        }
        write_json(spark, f"{path}/{METADATA_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by ``save``."""
        metadata = read_json(spark, f"{path}/{METADATA_FILE}")
        trees_df = spark.read.schema(to_ddl(TABLES["model_trees"])).parquet(
            f"{path}/trees"
        )
        inputs = metadata["inputs"] and ModelInputs.load(
            spark, path, metadata["inputs"]
        )
        return cls(TreeEnsemble.from_trees(trees_df, metadata["logistic"]), inputs)

    def _is_compact(self) -> bool:
        tree_sizes = np.bincount(self.ensemble.nodes.tree)
        return (
            len(self.ensemble.features) <= _MAX_COMPILED_FEATURES
            and len(tree_sizes) <= _MAX_COMPILED_TREES
            and tree_sizes.sum() <= _MAX_COMPILED_NODES
            and tree_sizes.max() <= _MAX_COMPILED_NODES_PER_TREE
        )

    def _link(self, leaf_sum: Column) -> Column:
        # A mean of probabilities can exceed 1 due to floating-point error.
        return (
            1 / (1 + exp(-leaf_sum))
            if self.ensemble.logistic
            else least(leaf_sum, lit(1.0))
        )


def _leaf_sum_sql(nodes: kernels.Nodes, inputs: list[str]) -> str:
    def to_sql(node: int) -> str:
        if nodes.feature[node] < 0:
            return sql.double(nodes.value[node])
        column = inputs[nodes.feature[node]]
        yes_sql = to_sql(nodes.yes[node])
        no_sql = to_sql(nodes.no[node])
        is_categorical = np.isfinite(nodes.low[node])
        yes_op, no_op, split_value = (
            ("=", "!=", nodes.low[node])
            if is_categorical
            else ("<", ">=", nodes.high[node])
        )
        # Comparisons with null are never true, so the child for missing values goes in the else branch.
        if nodes.missing_is_yes[node]:
            return (
                f"IF({column} {no_op} {sql.double(split_value)}, {no_sql}, {yes_sql})"
            )
        return f"IF({column} {yes_op} {sql.double(split_value)}, {yes_sql}, {no_sql})"

    # Repeat each tree so that Spark's subexpression elimination generates a separate method for it. Otherwise all trees
    # share one method that is too long for the JIT compiler, and scoring is several times slower.
    return " + ".join(f"nanvl({tree}, {tree})" for tree in map(to_sql, nodes.roots()))
