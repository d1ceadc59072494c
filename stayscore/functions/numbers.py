"""Expressions for parsing and formatting numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, when

from stayscore.functions import sql

# An optional sign followed by ASCII digits with at most one decimal point.
PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_INTEGER = r"\A[+-]?[0-9]++\z"
_QUOTED_DECIMAL = rf"""\A"*+'*+ *+({PLAIN_DECIMAL}) *+'*+"*+\z"""

# One required decimal place, plus enough optional places for the smallest double.
_FULL_PRECISION_FORMAT = "concat('0.0', repeat('#', 340))"


def is_plain_integer(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is an optionally signed string of ASCII digits that fits in a BIGINT."""
    return f"({expr} RLIKE {sql.literal(_PLAIN_INTEGER)} AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def has_quote(expr: str) -> str:
    """Return SQL that checks whether ``expr`` contains an ASCII double or single quote."""
    return f"""(contains({expr}, '"') OR contains({expr}, '\\''))"""


def repair_quoted_number(
    column: str,
    min_value: float = 1,
    max_value: float = 5,
    bound_unquoted: bool = False,
) -> Column:
    """Parse a string column of optionally quoted numbers as doubles, returning null for invalid values.

    Strips outer double quotes, then single quotes, then spaces; the remainder must be a plain decimal. Quoted
    values were entered manually, so they must be between ``min_value`` and ``max_value``. Unquoted values are
    range-checked only if ``bound_unquoted`` is set.
    """
    text = f"CAST({sql.ident(column)} AS STRING)"
    pattern = sql.literal(_QUOTED_DECIMAL)
    value = f"double(regexp_extract({text}, {pattern}))"
    is_out_of_range = (
        f"({value} < {sql.double(min_value)} OR {value} > {sql.double(max_value)})"
    )
    is_rejected = (
        is_out_of_range
        if bound_unquoted
        else f"{has_quote(text)} AND {is_out_of_range}"
    )
    # Matching the regex first is much cheaper than a failed cast, which throws internally even in try_cast.
    parsed = f"IF({text} RLIKE {pattern} AND NOT ({is_rejected}), {value}, NULL)"
    if bound_unquoted:
        return F.expr(parsed)
    # Fast path: almost all values are a single unquoted digit and can skip the regex.
    is_single_digit = f"octet_length({text}) = 1 AND contains('0123456789', {text})"
    return F.expr(
        f"IF({is_single_digit}, double(ascii({text}) - ascii('0')), {parsed})"
    )


def format_decimal(value: Column) -> Column:
    """Format a number at full precision, with at least one decimal place and no scientific notation."""
    zero_normalized = value + 0.0
    text = zero_normalized.cast("string")
    fixed_point = call_function(
        "format_number", zero_normalized, F.expr(_FULL_PRECISION_FORMAT)
    )
    return when(text.contains("E"), fixed_point).otherwise(text)
