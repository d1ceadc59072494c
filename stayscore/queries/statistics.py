"""Distribution statistics for the numeric measures, and tests of association with attrition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore import hr
from stayscore.operators import association, correlation, distributions, outliers
from stayscore.operators.cleaning import with_target
from stayscore.operators.outliers import REMOVAL_THRESHOLD, OutlierLimits
from stayscore.plans.cleaning import clean_sheet
from stayscore.plans.hr_features import NUMERIC_COLUMNS, TEXT_COLUMNS, fit_features
from stayscore.session import cached, create_local_df
from stayscore.sources.tables import read_table

# Maximum rank error of an approximate quantile, as a fraction of the number of values.
RANK_ERROR = 0.001


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each measure and the bonus."""
    return distributions.describe(
        read_table(spark, data_dir, "employees"), [*hr.MEASURES, "bonus_amount"]
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's outlier bounds and count, and its mean and standard deviation with and without outliers."""
    employees_df = read_table(spark, data_dir, "employees")
    return outliers.outlier_summary(
        employees_df, OutlierLimits.fit(employees_df, hr.MEASURES)
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier removal bounds from approximate medians, with exact counts of out-of-bounds values."""
    employees_df = read_table(spark, data_dir, "employees")
    limits = OutlierLimits.fit(
        employees_df, hr.MEASURES, RANK_ERROR
    ).with_nonzero_mads()
    summary_df = outliers.outlier_summary(employees_df, limits, REMOVAL_THRESHOLD)
    return summary_df.where("n > 0").drop("mean", "std", "mean_inside", "std_inside")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each measure, with and without outliers."""
    return _build_distributions(spark, data_dir).histograms()


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the smoothed density of each measure at 200 points, with and without outliers."""
    return _build_distributions(spark, data_dir).densities()


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure by attrition class."""
    return distributions.box_stats(
        _read_labelled_employees(spark, data_dir), hr.MEASURES
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure, overall and by attrition class."""
    scopes = {"all": "true", "left": f"{hr.TARGET} = 1", "stayed": f"{hr.TARGET} = 0"}
    return distributions.approx_quartiles(
        _read_labelled_employees(spark, data_dir), hr.MEASURES, scopes, RANK_ERROR
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the measures and the target."""
    return correlation.correlations(
        _read_labelled_employees(spark, data_dir), [*hr.MEASURES, hr.TARGET]
    )


def anova_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA comparing the mean of each measure between attrition classes."""
    return association.anova(_read_labelled_employees(spark, data_dir), hr.MEASURES)


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical column and attrition."""
    return association.chi_square(
        _read_labelled_employees(spark, data_dir), hr.CATEGORIES
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each original and engineered feature of the cleaned employee data for association with attrition."""
    with cached(clean_sheet(read_table(spark, data_dir, "employees"))) as clean_df:
        results_df = association.screen_features(
            fit_features(clean_df).transform(clean_df),
            [*NUMERIC_COLUMNS, *TEXT_COLUMNS],
        )
        return create_local_df(spark, results_df.collect(), results_df.schema)


def _read_labelled_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_target(read_table(spark, data_dir, "employees"))


def _build_distributions(
    spark: SparkSession, data_dir: str
) -> distributions.DistributionProfiler:
    employees_df = read_table(spark, data_dir, "employees")
    return distributions.DistributionProfiler(
        employees_df, OutlierLimits.fit(employees_df, hr.MEASURES)
    )
