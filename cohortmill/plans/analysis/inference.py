"""Hypothesis tests on the analytic dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cohortmill.functions.values import as_column
from cohortmill.operators import association
from cohortmill.operators.baseline_table import baseline_tests
from cohortmill.operators.group_tests import (
    kolmogorov_smirnov,
    kruskal_wallis,
    one_way_anova,
    welch_test,
)
from cohortmill.operators.joins import join_group_summary
from cohortmill.operators.reshape import complete, unpivot, union_labelled
from cohortmill.plans.analysis.variables import (
    AGE,
    BASELINE_CATEGORICAL,
    BASELINE_NUMERIC,
    DURATION,
    TREATED,
    load_patients,
)
from cohortmill.runtime import run_concurrently
from cohortmill.sources.schemas import COMORBIDITY_FLAGS
from cohortmill.sources.workspace import Workspace

__all__ = [
    "table_one_tests",
    "confirmatory_test_report",
    "two_by_two_association",
    "exact_association_tests",
    "kendall_correlation_test",
    "ks_two_sample_test",
]


def table_one_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test each baseline variable for a difference between treatment arms and report the standardised difference."""
    return baseline_tests(
        load_patients(spark, source), BASELINE_NUMERIC, BASELINE_CATEGORICAL, TREATED
    )


def confirmatory_test_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run six parametric and rank-based tests of whether treatment duration differs by sex or correlates with age.

    Also writes the mean duration for women and men, with the confidence interval of the difference.
    """
    workspace = Workspace(spark, output)
    df = load_patients(spark, source)
    durations = df.filter(col("sex").isin("F", "M")).select(
        "sex", col(DURATION).cast("double").alias("value")
    )
    pairs = df.select(col(AGE).alias("x"), col(DURATION).alias("y"))
    rename_map = {"mean_first": "mean_f", "mean_second": "mean_m"}
    means = welch_test(durations, col("sex") == "F").withColumnsRenamed(rename_map)
    welch, kruskal, spearman = run_concurrently(
        spark,
        lambda: workspace.save("duration_means_by_sex", means),
        lambda: kruskal_wallis(durations, "sex"),
        lambda: association.with_correlation_test(association.spearman(pairs)),
    )
    pearson = association.with_correlation_test(association.pearson(pairs))
    anova = join_group_summary(
        one_way_anova(durations, "sex"), welch.select("estimate")
    )
    kruskal = join_group_summary(kruskal, welch.select("n", "estimate"))

    def to_report_row(
        result_df: DataFrame,
        estimate: str,
        statistic: str,
        dof: Column | str,
        p_value: str,
    ) -> DataFrame:
        values = result_df.select(
            "n", estimate, statistic, as_column(dof).cast("double"), p_value
        )
        return values.toDF("n", "estimate", "statistic", "df", "p_value")

    results = {
        "welch": to_report_row(welch, "estimate", "statistic", "df", "p_value"),
        "welch_greater": to_report_row(
            welch, "estimate", "statistic", "df", "p_greater"
        ),
        "anova": to_report_row(anova, "estimate", "f_statistic", col("n") - 2, "f_p"),
        "kruskal": to_report_row(kruskal, "estimate", "h_statistic", lit(1), "h_p"),
        "pearson": to_report_row(pearson, "r", "statistic", "df", "p_value"),
        "spearman": to_report_row(spearman, "r", "statistic", "df", "p_value"),
    }
    return workspace.save("confirmatory_test_report", union_labelled(results, "test"))


def two_by_two_association(spark: SparkSession, source: str) -> DataFrame:
    """Compare riluzole use in men versus women: 2x2 cell counts, odds ratio, chi-square test and effect sizes."""
    contingency_table = association.two_by_two(
        load_patients(spark, source), _is_male(), col(TREATED) == 1
    )
    results = association.with_chi_square(
        association.with_odds_ratio(contingency_table)
    )
    cell_names = {"n00": "f0", "n01": "f1", "n10": "m0", "n11": "m1"}
    stat_cols = [
        "odds_ratio",
        "ci_low",
        "ci_high",
        "chi_square",
        "p_value",
        "phi",
        "cramers_v",
    ]
    return results.select(*cell_names, *stat_cols).withColumnsRenamed(cell_names)


def exact_association_tests(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact tests and median-unbiased odds ratios for sex and each comorbidity against riluzole use."""
    conditions = {
        "sex_m": _is_male(),
        **{name: col(name) == 1 for name in COMORBIDITY_FLAGS},
    }
    long_df = unpivot(
        load_patients(spark, source), conditions, [TREATED], kind="boolean"
    )
    contingency_tables = association.two_by_two(
        long_df, col("value"), col(TREATED) == 1, ["variable"]
    )
    return association.with_exact_tests(contingency_tables).drop("n10", "n01", "n00")


def kendall_correlation_test(spark: SparkSession, source: str) -> DataFrame:
    """Compute Kendall's rank correlation between age at diagnosis and treatment duration over all patient pairs."""
    return association.kendall(
        load_patients(spark, source).select(
            col(AGE).alias("x"), col(DURATION).alias("y")
        )
    )


def ks_two_sample_test(spark: SparkSession, source: str) -> DataFrame:
    """Run Kolmogorov-Smirnov tests of BMI in untreated versus treated patients, and age versus treatment duration."""

    def build_observation(comparison: str, in_first: Column, value_col: str) -> Column:
        value = col(value_col).cast("double").alias("value")
        return struct(
            lit(comparison).alias("comparison"), in_first.alias("in_first"), value
        )

    samples = array(
        build_observation("bmi_by_arm", col(TREATED) == 0, "bmi"),
        build_observation("age_vs_duration", lit(True), AGE),
        build_observation("age_vs_duration", lit(False), DURATION),
    )
    results = kolmogorov_smirnov(
        load_patients(spark, source).select(inline(samples)),
        col("in_first"),
        ["comparison"],
    )
    return complete(
        results, "comparison", ["bmi_by_arm", "age_vs_duration"], ["n1", "n2"]
    )


def _is_male() -> Column:
    """Return true for 'M', false for 'F', and null for any other or missing ``sex`` value."""
    return when(col("sex").isin("F", "M"), col("sex") == "M")
