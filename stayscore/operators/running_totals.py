"""Skew-resistant running totals and row numbers within groups of any size.

A window function processes each group in a single task, which fails when one group holds much of the table.
To avoid this, large groups are range-partitioned into slices by sort key. The window runs per slice, and each
result is then offset by the totals of the preceding slices. Slice boundaries affect load balancing only,
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from stayscore.functions import sql

SLICE = "_slice"
SLICE_ROWS = 20_000

_SAMPLES_PER_SLICE = 8
# Caps the number of boundaries, and so the size of every broadcast here. Past the cap, slices grow instead.
_MAX_SLICES = 32_768
# Number of tasks that apply the sample limit in parallel before a single task merges their output.
_BOUNDARY_SELECTION_TASKS = 16


class _SliceBoundaries(NamedTuple):
    """The ordered sort keys that start a new slice in each large group, and the maximum boundary count per group."""

    table: DataFrame
    most: int


def with_slice_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the ``SLICE`` column, a slice ID that is non-decreasing in sort order within each group of ``keys``.

    ``order_by`` lists SQL expressions, sorted ascending, whose combination must be unique within a group.
    Each slice has about ``slice_rows`` rows, and a smaller group forms a single slice.
    """
    return _assign_slices(
        df, keys, order_by, _sample_boundaries(df, keys, order_by, slice_rows)
    )


def fit_slicer(
    df: DataFrame, order_by: Sequence[str], slice_rows: int = SLICE_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Sample global slice boundaries from ``df`` and return a function that uses them to add ``SLICE`` to any input."""
    keys = ["_everything"]
    boundaries = _sample_boundaries(
        df.withColumn(*keys, lit(0)), keys, order_by, slice_rows
    )
    return lambda input_df: _assign_slices(
        input_df.withColumn(*keys, lit(0)), keys, order_by, boundaries
    ).drop(*keys)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """For each ``name: SQL expression`` in ``value_exprs``, add its inclusive running sum as ``name``.

    The group total is added as ``<name>_total``. See ``with_slice_id`` for ``keys`` and ``order_by``.
    """
    boundaries = _sample_boundaries(df, keys, order_by, slice_rows)
    sliced_df = _assign_slices(df, keys, order_by, boundaries)
    partial_sums_df = sql.with_columns(
        sliced_df, _window_sums(value_exprs, [*keys, SLICE], order_by, "CURRENT ROW")
    )
    if boundaries is None:
        return partial_sums_df.drop(SLICE)

    large_groups_df = _assign_slices(df, keys, order_by, boundaries, how="inner")
    slice_totals_df = large_groups_df.groupBy(*keys, SLICE).agg(
        *(F.expr(f"sum({expr}) AS _{name}") for name, expr in value_exprs.items())
    )
    offset_exprs = _window_sums(
        {f"_{name}": f"_{name}" for name in value_exprs}, keys, [SLICE], "1 PRECEDING"
    )
    joined_df = _join_small_table(
        partial_sums_df,
        sql.with_columns(slice_totals_df, offset_exprs),
        [*keys, SLICE],
        "left",
    )
    running_sum_exprs = {name: f"{name} + coalesce(_{name}, 0)" for name in value_exprs}
    group_total_exprs = {
        f"{name}_total": f"coalesce(_{name}_total, {name}_total)"
        for name in value_exprs
    }
    return sql.with_columns(joined_df, running_sum_exprs | group_total_exprs).drop(
        SLICE, *offset_exprs
    )


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``. If ``keys`` is empty, number rows globally."""
    if not keys:
        single_group_df = df.selectExpr("*", "0 AS _everything")
        return positions(
            single_group_df, ["_everything"], order_by, output_col, slice_rows
        ).drop("_everything")
    return running_totals(df, keys, order_by, {output_col: "1"}, slice_rows).drop(
        f"{output_col}_total"
    )


def _window_sums(
    value_exprs: Mapping[str, str],
    keys: Sequence[str],
    order_by: Sequence[str],
    frame_end: str,
) -> dict[str, str]:
    partition_clause = f"PARTITION BY {', '.join(map(sql.ident, keys))}"
    window_spec = f"{partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    running_sum_exprs = {
        name: f"sum({expr}) OVER ({window_spec})" for name, expr in value_exprs.items()
    }
    return running_sum_exprs | {
        f"{name}_total": f"sum({expr}) OVER ({partition_clause})"
        for name, expr in value_exprs.items()
    }


def _place(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(f'{expr} AS by_{index}' for index, expr in enumerate(order_by))})"


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> _SliceBoundaries | None:
    """Select every nth sort key of a hash sample as a boundary. Return None if no group is large enough to have one."""
    keys_sql = ", ".join(map(sql.ident, keys))
    sample_fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    is_boundary = f"(place, index) -> (index + 1) % {_SAMPLES_PER_SLICE} = 0"
    boundaries_df = (
        df.selectExpr(*map(sql.ident, keys), f"{_place(order_by)} AS place")
        .selectExpr("*", f"shiftrightunsigned(xxhash64({keys_sql}, place), 11) AS draw")
        .where(f"draw < {int(sample_fraction * 2**53)}")
        .repartition(_BOUNDARY_SELECTION_TASKS, "draw")
        .orderBy("draw")
        .limit(_MAX_SLICES * _SAMPLES_PER_SLICE)
        .groupBy(*keys)
        .agg(
            F.expr(f"filter(sort_array(collect_list(place)), {is_boundary}) AS _fences")
        )
        .where("size(_fences) > 0")
    )
    arrow_table = boundaries_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return _SliceBoundaries(
        df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
        max(map(len, arrow_table["_fences"])),
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: _SliceBoundaries | None,
    how: str = "left",
) -> DataFrame:
    """Set ``SLICE`` to the number of boundaries at or before each row, using a binary search unrolled for codegen."""
    sliced_df = df.selectExpr("*", f"0 AS {SLICE}")
    if boundaries is None:
        return sliced_df
    sliced_df = _join_small_table(sliced_df, boundaries.table, keys, how).selectExpr(
        "*", f"{_place(order_by)} AS _place"
    )
    for power in reversed(range(boundaries.most.bit_length())):
        step = 2**power
        sliced_df = sliced_df.withColumn(
            SLICE,
            F.expr(
                f"{SLICE} + IF(get(_fences, {SLICE} + {step - 1}) <= _place, {step}, 0)"
            ),
        )
    return sliced_df.drop("_fences", "_place")


def _join_small_table(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join ``small_df``, which has at most two rows per boundary, using null-safe key equality."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = sql.all_of(
        f"{sql.ident(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        broadcast(small_df.withColumnsRenamed(key_aliases)), F.expr(join_condition), how
    ).drop(*key_aliases.values())
