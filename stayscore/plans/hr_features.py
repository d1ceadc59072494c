"""Features derived from the HR sheet, and placeholder survey answers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, try_divide

from stayscore import hr
from stayscore.functions import sql
from stayscore.functions.bins import compare_to_baseline, right_closed_bins
from stayscore.functions.draws import choice
from stayscore.functions.labels import YES
from stayscore.functions.numbers import format_decimal
from stayscore.operators.features import (
    Feature,
    FeatureSet,
    group_mean,
    group_mode,
    quartile_edges,
)

# Lower bin edges and labels for the age groups, and labels for the distance quartiles.
AGE_EDGES = (0, 30, 40, 50)
AGE_GROUPS = ("Under 30", "30-40", "40-50", "50+")
DISTANCE_GROUPS = ("Close", "Moderate", "Far", "Very Far")

# Placeholder survey fields, with the probability of each answer.
SURVEY_ANSWERS = {
    "work_life_balance_score_dummy": dict.fromkeys(range(1, 6), 0.2),
    "work_place_satisfaction_score_dummy": dict.fromkeys(range(1, 6), 0.2),
    "employee_engagement_level_dummy": {"High": 0.4, "Medium": 0.4, "Low": 0.2},
    "training_opportunities_bool_dummy": {True: 0.4, False: 0.6},
}

_trusted_feature = partial(Feature, trusted=True)


def _concat_with_underscore(first: Column, second: Column) -> Column:
    return concat(first, lit("_"), second)


def _relative_satisfaction_feature(group_column: str) -> Feature:
    return _trusted_feature(
        f"satisfaction_to_{group_column}",
        (hr.SATISFACTION, group_column),
        lambda satisfaction, _, baseline: compare_to_baseline(satisfaction, baseline),
        learn=lambda df: group_mode(df, group_column, hr.SATISFACTION),
    )


NUMERIC_FEATURES = (
    _trusted_feature(
        "role_tenure_ratio", ("years_in_current_role", hr.TENURE), try_divide
    ),
    _trusted_feature(
        "promotion_tenure_ratio", ("years_since_last_promotion", hr.TENURE), try_divide
    ),
    _trusted_feature(
        "salary_hike_to_income", ("percent_salary_hike", "monthly_income"), try_divide
    ),
    _trusted_feature(
        "dept_overtime_ratio",
        ("department", "over_time"),
        lambda _department, _over_time, overtime_ratio: overtime_ratio,
        learn=lambda df: group_mean(
            df, "department", f"int(over_time <=> {sql.literal(YES)})"
        ),
    ),
    _trusted_feature(
        "tenure_performance",
        (hr.TENURE, "performance_rating"),
        lambda tenure, rating: tenure * rating,
    ),
)
TEXT_FEATURES = (
    _relative_satisfaction_feature("job_role"),
    _relative_satisfaction_feature("department"),
    _trusted_feature(
        "distance_group",
        ("distance_from_home",),
        lambda distance, edges: right_closed_bins(distance, edges, DISTANCE_GROUPS),
        learn=lambda df: quartile_edges(df, "distance_from_home"),
    ),
    _trusted_feature(
        "age_group", ("age",), lambda age: right_closed_bins(age, AGE_EDGES, AGE_GROUPS)
    ),
    _trusted_feature(
        "marital_gender", ("marital_status", "gender"), _concat_with_underscore
    ),
    _trusted_feature(
        "overtime_satisfaction",
        ("over_time", hr.SATISFACTION),
        lambda over_time, satisfaction: _concat_with_underscore(
            over_time, format_decimal(satisfaction)
        ),
    ),
)
STANDARD_FEATURES = (*NUMERIC_FEATURES, *TEXT_FEATURES)

# Not part of the standard preparation, but available by name.
OPTIONAL_FEATURES = (
    _trusted_feature(
        "income_to_dept_mean",
        ("monthly_income", "department"),
        lambda income, _, mean: try_divide(income, mean),
        learn=lambda df: group_mean(df, "department", sql.number("monthly_income")),
    ),
    _trusted_feature(
        "performance_satisfaction",
        ("performance_rating", hr.SATISFACTION),
        lambda rating, satisfaction: _concat_with_underscore(
            format_decimal(rating), format_decimal(satisfaction)
        ),
    ),
)

# Numeric and text columns of a cleaned sheet, including the standard features.
NUMERIC_COLUMNS = (*hr.NUMBERS, *(feature.name for feature in NUMERIC_FEATURES))
TEXT_COLUMNS = (*hr.CATEGORIES, *(feature.name for feature in TEXT_FEATURES))


def fit_features(df: DataFrame, names: Sequence[str] | None = None) -> FeatureSet:
    """Fit the named features, or the standard ones by default. The satisfaction column must already be numeric."""
    features_by_name = {
        feature.name: feature for feature in (*STANDARD_FEATURES, *OPTIONAL_FEATURES)
    }
    return FeatureSet.fit(
        df,
        (
            STANDARD_FEATURES
            if names is None
            else [features_by_name[name] for name in names]
        ),
    )


def with_survey_fields(
    df: DataFrame, key: str = hr.EMPLOYEE_ID, seed: int = hr.SEED
) -> DataFrame:
    """Add random placeholder answers until real staff survey data is available. No model uses them."""
    return sql.with_columns(
        df,
        {
            name: choice(key, name, seed, weights)
            for name, weights in SURVEY_ANSWERS.items()
        },
    )


def survey_columns(df: DataFrame) -> list[str]:
    """Return the names of the survey columns in ``df``, including one-hot columns derived from them."""
    return [name for name in df.columns if name.startswith(tuple(SURVEY_ANSWERS))]
