"""Build the data for an explanation heatmap, ordered so that rows with similar risk factors are adjacent.

Clustering would require all pairwise distances. Instead, rows are Z-ordered by their Shapley values, which takes a
single sort. Each chunk of a few thousand consecutive rows is then reordered by greedy nearest-neighbour search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscore.functions import sql
from stayscore.models.explain import SHAPLEY, Explained
from stayscore.operators.running_totals import positions
from stayscore.operators.stacking import slot_name_sql

MAX_DISPLAY_FEATURES = 9
CHAIN_ROWS = 8_192
OTHER = "other"

_Z_ORDER_BITS = 60


def heatmap(
    explained: Explained,
    key: str,
    top_n: int = MAX_DISPLAY_FEATURES,
    chunk_size: int = CHAIN_ROWS,
) -> DataFrame:
    """For each unique ``key``, return a row for each of the ``top_n`` features and one row summing the rest.

    Each row has the ``feature_rank`` by mean absolute Shapley value, the ``shapley_value``, the ``total`` of the key's
    values, and the key's 1-based ``position``. The result does not depend on input order.
    """
    features = list(explained.features)
    explained = Explained(explained.rows.select(key, SHAPLEY), features).stored()
    weights = dict.fromkeys(features, 0.0) | dict(
        explained.summary().drop("n_rows").collect()
    )
    ranked = sorted(features, key=lambda name: (-weights[name], name))
    exprs = [f"{SHAPLEY}[{features.index(name)}]" for name in ranked]
    cells = [*exprs[:top_n], " + ".join(exprs[top_n:]) or "0D"]

    z_order_df = explained.rows.selectExpr(
        "*", f"{_z_order_sql(exprs, [weights[name] for name in ranked])} AS curve"
    )
    ordered_df = positions(z_order_df, [], ["curve", sql.ident(key)], "position").drop(
        "curve"
    )

    def order_by_nearest_neighbour(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("position").drop_columns("run")
        points = (
            chunk[SHAPLEY].combine_chunks().flatten().to_numpy().reshape(len(chunk), -1)
        )
        # Minimise half the squared distance, omitting the term that is constant across candidates.
        half_sq_norms = (points**2).sum(axis=1) / 2
        current = 0
        order = []
        for _ in range(len(chunk)):
            order.append(current)
            half_sq_norms[current] = np.inf
            current = np.argmin(
                half_sq_norms - np.einsum("ij,j->i", points, points[current])
            )
        return chunk.take(order).set_column(
            chunk.column_names.index("position"), "position", chunk["position"]
        )

    chunked_df = ordered_df.selectExpr("*", f"(position - 1) DIV {chunk_size} AS run")
    return (
        chunked_df.groupBy("run")
        .applyInArrow(order_by_nearest_neighbour, ordered_df.schema)
        .selectExpr(
            key,
            "position",
            f"{' + '.join(cells)} AS total",
            f"posexplode(array({', '.join(cells)}))",
        )
        .withColumnsRenamed({"pos": "slot", "col": "shapley_value"})
        .selectExpr(
            key,
            slot_name_sql([*ranked[:top_n], OTHER], "feature"),
            "slot + 1 AS feature_rank",
            "shapley_value",
            "total",
            "position",
        )
    )


def _z_order_sql(exprs: Sequence[str], weights: Sequence[float]) -> str:
    """Build the SQL expression for a Z-order index. Each bit bisects the cells along their widest dimension."""
    # Round the means so that floating-point noise from summation order does not affect the index.
    spans = [8 * float(f"{weight:.2g}") or 1.0 for weight in weights]
    widths = [span if weight else 0.0 for span, weight in zip(spans, weights)]
    n_splits = [0] * len(exprs)
    bits = []
    for bit_index in reversed(range(_Z_ORDER_BITS)):
        widest = widths.index(max(widths))
        widths[widest], n_splits[widest] = widths[widest] / 2, n_splits[widest] + 1
        scaled = f"least(greatest({exprs[widest]} / {sql.double(spans[widest])} + 0.5D, 0D), 0.999999D)"
        bits.append(
            f"shiftleft(bigint({scaled} * {sql.double(2 ** n_splits[widest])}) & 1, {bit_index})"
        )
    return " | ".join(bits)
