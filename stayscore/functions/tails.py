"""Upper tails of the F and chi-square distributions, as native expressions.

After a change of variable both densities are smooth bells of a known width. A tail is then the area under
the bell beyond the statistic over its whole area, which needs no gamma function and stays accurate for any
number of degrees of freedom.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_QUADRATURE_PANELS = 200
# A bell has no mass worth counting further than this many widths from its top.
_INTEGRATION_RADIUS = 9


def f_upper_tail(statistic: str, dof: str) -> Column:
    """The chance of at least ``statistic`` under F with 1 and ``dof`` degrees of freedom (both SQL text)."""
    # With x = atan(sqrt(F / dof)), the density is proportional to cos(x) ** (dof - 1).
    bell = f"exp((1 - ({dof})) / 2 * log1p(pow(tan(x), 2)))"
    end = f"least(pi() / 2, try_divide({_INTEGRATION_RADIUS}, sqrt({dof})))"
    return _upper_tail_probability(
        bell, "0D", f"atan(sqrt(try_divide({statistic}, {dof})))", end
    )


def chi_square_upper_tail(statistic: str, dof: str) -> Column:
    """The chance of at least ``statistic`` under chi-square with ``dof`` >= 1 degrees of freedom (both SQL text)."""
    # With x = sqrt(statistic), the density is proportional to x ** (dof - 1) * exp(-x * x / 2).
    top = f"sqrt({dof})"
    bell = f"exp((({dof}) - 1) * ln(x / {top}) - (x * x - ({dof})) / 2)"
    return _upper_tail_probability(
        bell,
        f"greatest(0D, {top} - {_INTEGRATION_RADIUS})",
        f"sqrt({statistic})",
        f"({top} + {_INTEGRATION_RADIUS})",
    )


def _upper_tail_probability(bell: str, start: str, position: str, end: str) -> Column:
    return expr(
        f"""CASE WHEN {position} >= {end} THEN 0D
                 WHEN {position} <= {start} THEN 1D
                 WHEN {position} IS NOT NULL THEN {_integrate(bell, position, end)} / {_integrate(bell, start, end)} END"""
    )


def _integrate(bell: str, start: str, end: str) -> str:
    """Two-point Gauss-Legendre quadrature over equal panels, up to a constant factor."""
    node = f"{start} + ({end} - {start}) * (i DIV 2 + 0.5D + (i % 2 - 0.5D) / sqrt(3)) / {_QUADRATURE_PANELS}"
    nodes = f"transform(sequence(0, {2 * _QUADRATURE_PANELS - 1}), i -> {node})"
    return f"(aggregate({nodes}, 0D, (area, x) -> area + {bell}) * ({end} - {start}))"
