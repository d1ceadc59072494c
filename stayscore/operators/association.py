"""Association tests against a binary target: ANOVA for numeric columns, chi-square for categorical ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stayscore.functions import sql
from stayscore.functions.tails import chi_square_upper_tail, f_upper_tail
from stayscore.hr import TARGET
from stayscore.operators.profiling import class_counts
from stayscore.operators.schema import classify_columns
from stayscore.operators.stacking import slot_name_sql, stack, stack_numbers, pad_slots

P_VALUE_DECIMALS = 4
SIGNIFICANCE = 0.05


def anova(df: DataFrame, columns: Sequence[str], target: str = TARGET) -> DataFrame:
    """Run a one-way ANOVA F-test per numeric column; null if either class is empty or both have zero variance."""
    label = sql.ident(target)
    values_df = stack_numbers(df, columns, [target]).selectExpr(
        "slot",
        f"IF({label} = 1, value, NULL) AS yes",
        f"IF({label} = 0, value, NULL) AS no",
    )
    dof = "(n_yes + n_no - 2)"
    ss_between = "pow(mean_yes - mean_no, 2) * n_yes * n_no / (n_yes + n_no)"
    return (
        pad_slots(values_df, len(columns))
        .groupBy("slot")
        .agg(
            *map(
                expr,
                [
                    "count(yes) AS n_yes",
                    "count(no) AS n_no",
                    "avg(yes) AS mean_yes",
                    "avg(no) AS mean_no",
                ],
            ),
            expr("min(yes) < max(yes) OR min(no) < max(no) AS varies"),
            expr("var_pop(yes) * count(yes) + var_pop(no) * count(no) AS within"),
        )
        .selectExpr(
            slot_name_sql(columns),
            "n_yes",
            "n_no",
            "mean_yes",
            "mean_no",
            f"IF(varies, try_divide({ss_between} * {dof}, within), NULL) AS f_statistic",
        )
        .withColumn(
            "p_value", F.round(f_upper_tail("f_statistic", dof), P_VALUE_DECIMALS)
        )
    )


def chi_square(
    df: DataFrame, columns: Sequence[str], target: str = TARGET, correction: bool = True
) -> DataFrame:
    """Run Pearson's chi-square test of independence between each column and the target.

    With two classes, the statistic is the count-weighted sum of squared deviations of the levels' positive rates,
    divided by ``p * (1 - p)``, so it reduces to sums over the levels regardless of cardinality. ``correction`` applies
    Yates' continuity correction to 2x2 tables, where all four cells deviate equally from their expected counts.
    """
    levels_df = stack(df, [f"string({sql.ident(name)})" for name in columns], [target])
    contingency_df = class_counts(levels_df, target).selectExpr(
        "slot", "n_yes", "n_no", "n_yes + n_no AS size"
    )
    pearson = "greatest(0D, squares - n_yes * (n_yes / n)) / variance"
    yates = "pow(greatest(0D, sqrt(pearson) - 0.5 * sqrt(inverse_sizes / variance)), 2)"
    return (
        pad_slots(contingency_df, len(columns))
        .groupBy("slot")
        .agg(
            *map(
                expr,
                [
                    "count(size) AS levels",
                    "sum(n_yes) AS n_yes",
                    "sum(n_no) AS n_no",
                    "sum(size) AS n",
                ],
            ),
            expr("sum(1D / size) AS inverse_sizes"),
            expr("sum(n_yes * (n_yes / size)) AS squares"),
        )
        .selectExpr("*", "int((levels - 1) * (sign(n_yes) + sign(n_no) - 1)) AS dof")
        .selectExpr("*", "n_yes / n * (n_no / n) AS variance")
        .selectExpr(
            "*", f"CASE WHEN dof > 0 THEN {pearson} WHEN dof = 0 THEN 0D END AS pearson"
        )
        .selectExpr(
            slot_name_sql(columns),
            "coalesce(n, 0) AS n",
            "dof",
            f"IF(dof = 1 AND {correction}, {yates}, pearson) AS statistic",
        )
        .withColumn(
            "p_value",
            F.round(
                chi_square_upper_tail("statistic", "greatest(dof, 1)"), P_VALUE_DECIMALS
            ),
        )
    )


def screen_features(
    df: DataFrame, columns: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Test each column for association with the target: ANOVA for numeric columns, chi-square for the rest."""
    kinds = classify_columns(df, columns)
    categorical = [*kinds.text, *kinds.boolean]
    result_dfs = []
    if kinds.numeric:
        anova_df = anova(df, kinds.numeric, target)
        result_dfs.append(
            anova_df.selectExpr(
                "column_name", "'anova'", "n_yes + n_no", "f_statistic", "p_value"
            )
        )
    if categorical:
        result_dfs.append(
            chi_square(df, categorical, target).selectExpr(
                "column_name", "'chi_square'", "n", "statistic", "p_value"
            )
        )
    return (
        reduce(DataFrame.union, result_dfs)
        .toDF("feature", "test", "n", "statistic", "p_value")
        .selectExpr("*", f"p_value <= {sql.double(SIGNIFICANCE)} AS significant")
    )
