"""A common representation for tree models, whether fitted by MLlib or loaded from the run store."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayscore.functions import sql
from stayscore.models.kernels import Nodes
from stayscore.sources.tables import TABLES

# A model is sent to every task, at about 75 bytes per node.
MAX_NODES = 5_000_000


def validate_model_size(n_nodes: int) -> None:
    """Raise ``ValueError`` if the node count exceeds ``MAX_NODES``."""
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"A model of more than {MAX_NODES} nodes is too large to send to the tasks"
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble over named ``features``. ``categories`` lists each string feature's levels, encoded from 1.

    The sum of a row's leaf values is its log-odds if the model is ``logistic``, and its probability otherwise.
    """

    features: list[str]
    categories: dict[str, list[str]]
    nodes: Nodes
    logistic: bool = True

    @classmethod
    def from_trees(cls, trees_df: DataFrame, logistic: bool = True) -> TreeEnsemble:
        """Collect one model from a DataFrame with the ``model_trees`` schema."""
        nodes_df = trees_df.selectExpr(
            "tree_no", "tree_id", "posexplode(nodes) AS (node_no, node)"
        )
        return cls.from_nodes(
            nodes_df.select("tree_no", "tree_id", "node_no", "node.*"), logistic
        )

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, logistic: bool = True) -> TreeEnsemble:
        """Collect one model from one row per node, with ``tree_no``, ``tree_id``, ``node_no`` and the node fields."""
        arrow_table = nodes_df.limit(MAX_NODES + 1).toArrow()
        validate_model_size(arrow_table.num_rows)
        pdf = arrow_table.to_pandas().sort_values(
            ["tree_no", "tree_id", "node_no"], ignore_index=True
        )

        feature_indices, features = pdf["feature"].factorize(sort=True)
        is_categorical = pdf["feature"].notna() & pdf["category"].notna()
        levels = pdf[is_categorical].groupby("feature")["category"]
        codes = (
            levels.transform(lambda values: values.factorize(sort=True)[0] + 1)
            .reindex(pdf.index)
            .to_numpy(float)
        )
        root_offsets = np.arange(len(pdf)) - pdf["node_no"].to_numpy()
        nodes = Nodes(
            tree=np.cumsum(pdf["node_no"].to_numpy() == 0) - 1,
            feature=feature_indices,
            low=np.where(is_categorical, codes, -np.inf),
            high=np.where(is_categorical, codes + 1, pdf["threshold"].to_numpy(float)),
            missing_is_yes=(pdf["missing_child"] == pdf["yes_child"]).to_numpy(),
            yes=root_offsets + pdf["yes_child"].fillna(0).to_numpy(int),
            no=root_offsets + pdf["no_child"].fillna(0).to_numpy(int),
            gain=pdf["gain"].to_numpy(float),
            cover=pdf["cover"].to_numpy(float),
            value=pdf["leaf_value"].to_numpy(float),
        )
        return cls(
            list(features),
            {name: sorted(set(values)) for name, values in levels},
            nodes,
            logistic,
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.nodes.roots())

    def to_trees(self, spark: SparkSession, run_id: str) -> DataFrame:
        """Convert the model to a DataFrame with the ``model_trees`` schema."""
        nodes, roots = self.nodes, self.nodes.roots()
        is_leaf = nodes.feature < 0
        is_categorical = ~is_leaf & np.isfinite(nodes.low)
        names = np.array([*self.features, None], object)[nodes.feature]
        levels = np.full(len(is_leaf), None)
        levels[is_categorical] = [
            self.categories[name][int(code) - 1]
            for name, code in zip(names[is_categorical], nodes.low[is_categorical])
        ]
        yes_child, no_child = (
            (child - roots[nodes.tree]).astype("int32")
            for child in (nodes.yes, nodes.no)
        )
        cols = {
            "feature": pa.array(names, pa.string()),
            "threshold": pa.array(nodes.high, mask=is_leaf | is_categorical),
            "category": pa.array(levels, pa.string()),
            "yes_child": pa.array(yes_child, mask=is_leaf),
            "no_child": pa.array(no_child, mask=is_leaf),
            "missing_child": pa.array(
                np.where(nodes.missing_is_yes, yes_child, no_child), mask=is_leaf
            ),
            "gain": pa.array(nodes.gain, mask=is_leaf),
            "cover": pa.array(nodes.cover.astype("int64")),
            "leaf_value": pa.array(nodes.value, mask=~is_leaf),
        }
        trees = pa.ListArray.from_arrays(
            [*roots, len(is_leaf)],
            pa.StructArray.from_arrays(cols.values(), list(cols)),
        )
        table = pa.table(
            {"tree_no": np.arange(len(roots), dtype="int32"), "nodes": trees}
        )
        trees_df = spark.createDataFrame(
            table, f"tree_no int, nodes {TABLES['model_trees']['nodes']}"
        ).coalesce(1)
        id_sql = sql.literal(run_id)
        return trees_df.selectExpr(
            f"xxhash64({id_sql}, tree_no) AS tree_id",
            f"{id_sql} AS run_id",
            "tree_no",
            "nodes",
        )
