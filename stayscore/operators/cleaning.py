"""Drop unusable columns and rows, and report what was removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from stayscore.functions import sql
from stayscore.functions.labels import encode_target_lenient, strict_target
from stayscore.hr import LABEL, TARGET
from stayscore.operators.profiling import missing_profile
from stayscore.operators.schema import require_columns
from stayscore.session import create_local_df

MAX_MISSING_FRACTION = 0.5
STEP_COUNTS_SCHEMA = "step_no int, step string, rows_in bigint, rows_out bigint, rows_removed bigint, leavers_out bigint"

_RULES_PASSED_COLUMN = "_rules_passed"

# Named SQL predicates that a row must satisfy, applied in order. A null result counts as a failure.
Rules = Mapping[str, str]


def drop_sparse(
    df: DataFrame,
    max_missing_fraction: float = MAX_MISSING_FRACTION,
    protected: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose missing fraction exceeds ``max_missing_fraction``; ``protected`` columns are not scanned.

    Returns the pruned DataFrame and the ``missing_profile`` with a ``dropped`` flag.
    """
    candidates = [name for name in df.columns if name not in protected]
    profile = (
        missing_profile(sql.select(df, candidates)).collect() if candidates else []
    )
    sparse_columns = [
        row.column_name
        for row in profile
        if (row.missing_share or 0) > max_missing_fraction
    ]
    report_df = create_local_df(
        df.sparkSession,
        [(*row, row.column_name in sparse_columns) for row in profile],
        "column_name string, n_missing bigint, missing_share double, dropped boolean",
    )
    return df.drop(*sparse_columns), report_df


def with_target(
    df: DataFrame, label_column: str = LABEL, strict: bool = False
) -> DataFrame:
    """Add the 0/1 target. Labels other than Yes and No are encoded as 0, or fail the job if ``strict`` is set."""
    label = col(sql.ident(label_column))
    target = strict_target(label, fail=True) if strict else encode_target_lenient(label)
    return require_columns(df, [label_column]).withColumn(TARGET, target)


def validate_upper_bound(
    df: DataFrame, bound_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``is_valid`` and ``failed_columns``. A column fails if it exceeds ``bound_column`` or is not comparable."""
    checks = {
        name: f"{sql.number(name)} <= {sql.number(bound_column)}" for name in columns
    }
    failures = {
        name: f"({condition}) IS NOT TRUE" for name, condition in checks.items()
    }
    return df.selectExpr(
        "*",
        f"({sql.all_of(checks.values())}) IS TRUE AS is_valid",
        f"{sql.concat_matching_names(failures)} AS failed_columns",
    )


def filter_by_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that satisfy every rule."""
    return df.where(sql.all_of(rules.values()))


def step_counts(df: DataFrame, rules: Rules, target: str = TARGET) -> DataFrame:
    """Count the input, output, removed and remaining positive-class rows for each rule in a single scan."""
    return (
        _with_rules_passed(df, rules)
        .selectExpr(_step_counts_sql(rules, target))
        .selectExpr("inline(steps)")
    )


def observe_steps(
    df: DataFrame, rules: Rules, observation: Observation, target: str = TARGET
) -> DataFrame:
    """Attach ``observation`` so that the next action on the result records its ``step_counts`` as the list ``steps``."""
    return (
        _with_rules_passed(df, rules)
        .observe(observation, expr(_step_counts_sql(rules, target)))
        .drop(_RULES_PASSED_COLUMN)
    )


def _with_rules_passed(df: DataFrame, rules: Rules) -> DataFrame:
    first_failure = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {index}"
        for index, rule in enumerate(rules.values())
    )
    return df.selectExpr(
        "*", f"CASE {first_failure} ELSE {len(rules)} END AS {_RULES_PASSED_COLUMN}"
    )


def _step_counts_sql(rules: Rules, target: str) -> str:
    steps = ", ".join(
        f"""struct({step_no} AS step_no, {sql.literal(name)} AS step,
                   count_if({_RULES_PASSED_COLUMN} >= {step_no - 1}) AS rows_in, count_if({_RULES_PASSED_COLUMN} >= {step_no}) AS rows_out,
                   count_if({_RULES_PASSED_COLUMN} = {step_no - 1}) AS rows_removed,
                   count_if({_RULES_PASSED_COLUMN} >= {step_no} AND {sql.ident(target)} = 1) AS leavers_out)"""
        for step_no, name in enumerate(rules, start=1)
    )
    return f"array({steps}) AS steps"
