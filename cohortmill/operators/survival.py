"""Nonparametric survival analysis: Kaplan-Meier curves, life tables, median survival and the log-rank test.

Subjects have an integer ``time`` in days and a ``status`` of 1 (event) or 0 (censored). They are aggregated by day
before any window function runs, so window size is bounded by the number of days rather than the number of subjects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    least,
    lit,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from cohortmill.functions.dates import days_between
from cohortmill.functions.distributions import (
    Z_95,
    chi_square_upper,
    apply_distribution_function,
)
from cohortmill.functions.values import fill_null

# Floating-point tolerance for deciding whether a survival curve has reached 0.5.
_MEDIAN_TOLERANCE = 1e-9


def with_follow_up(df: DataFrame, start: str, end: str, status: str) -> DataFrame:
    """Add ``time`` and ``status``, keeping only subjects with at least one day of follow-up."""
    return df.withColumns(
        {"time": days_between(start, end), "status": col(status)}
    ).filter(col("time") > 0)


def require_integer_time(subjects: DataFrame) -> None:
    """Raise unless ``time`` has an integer type. Fractional times would make daily aggregates grow with cohort size."""
    if not isinstance(subjects.schema["time"].dataType, IntegralType):
        raise TypeError("time must be a whole number of days")


def _at_risk(exit_count: Column, by: Sequence[str]) -> Column:
    return F.sum(exit_count).over(Window.partitionBy(*by).orderBy(desc("time")))


def kaplan_meier(subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute at-risk, event and censored counts, survival and Greenwood's log-scale 95% CI at each distinct time."""
    require_integer_time(subjects)
    died = col("status") == 1
    daily = subjects.groupBy(*by, "time").agg(
        count_if(died).alias("n_event"), count_if(~died).alias("n_censor")
    )
    n_risk = _at_risk(col("n_event") + col("n_censor"), by).alias("n_risk")
    daily = daily.select(*by, "time", n_risk, "n_event", "n_censor")

    deaths = col("n_event")
    at_risk = col("n_risk").cast("double")
    survival = col("survival")
    window = Window.partitionBy(*by).orderBy("time")
    greenwood = F.sum(try_divide(deaths, at_risk * (at_risk - deaths))).over(window)
    curve = daily.withColumns(
        {"survival": product(1 - deaths / at_risk).over(window), "greenwood": greenwood}
    )
    ci_factor = exp(Z_95 * sqrt("greenwood"))
    ci_bounds = {
        "ci_low": survival / ci_factor,
        "ci_high": least(survival * ci_factor, lit(1.0)),
    }
    return curve.withColumns(
        {name: when(survival > 0, bound) for name, bound in ci_bounds.items()}
    ).drop("greenwood")


def build_life_table(
    curves: DataFrame, period_days: float, num_periods: int, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate Kaplan-Meier curves at the end of each ``period`` that still has subjects at risk."""
    time = col("time")
    period_end = col("period") * period_days
    latest_estimate = F.max(
        when(time <= period_end, struct("time", "survival", "ci_low", "ci_high"))
    )
    estimates = [
        when(latest_estimate.isNull(), 1.0).otherwise(latest_estimate[name]).alias(name)
        for name in ("survival", "ci_low", "ci_high")
    ]
    in_period = (time > period_end - period_days) & (time <= period_end)
    return (
        curves.withColumn("period", explode(sequence(lit(1), lit(num_periods))))
        .groupBy(*by, "period")
        .agg(
            F.max(when(time >= period_end, col("n_risk"))).alias("n_risk"),
            F.sum(when(in_period, col("n_event")).otherwise(0)).alias("n_event"),
            *estimates,
        )
        .dropna(subset=["n_risk"])
    )


def compute_median_survival(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first times each Kaplan-Meier curve and its confidence bounds reach 0.5, or null if not reached."""
    curve_col_by_output = {
        "median_days": "survival",
        "ci_low_days": "ci_low",
        "ci_high_days": "ci_high",
    }
    return curves.groupBy(*by).agg(
        F.max("n_risk").alias("n"),
        F.sum("n_event").alias("events"),
        *[
            F.min(when(col(curve_col) <= 0.5 + _MEDIAN_TOLERANCE, col("time"))).alias(
                name
            )
            for name, curve_col in curve_col_by_output.items()
        ],
    )


def log_rank(
    subjects: DataFrame, in_group: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run a log-rank chi-square test of a group against all other subjects, with its observed and expected deaths."""
    require_integer_time(subjects)
    died = col("status") == 1
    daily = subjects.groupBy(*by, "time").agg(
        count("*").alias("leaving"),
        count_if(in_group).alias("leaving_group"),
        count_if(died).alias("deaths"),
        count_if(died & in_group).alias("deaths_group"),
    )
    total_at_risk = _at_risk(col("leaving"), by)
    group_at_risk = _at_risk(col("leaving_group"), by)
    deaths = col("deaths")
    at_risk = col("at_risk")
    share = col("share")
    variance_term = try_divide(
        deaths * share * (1 - share) * (at_risk - deaths), at_risk - 1
    )
    return (
        daily.withColumns(
            {"at_risk": total_at_risk, "share": group_at_risk / total_at_risk}
        )
        .groupBy(*by)
        .agg(
            F.sum("leaving").alias("n"),
            F.sum("deaths_group").alias("observed"),
            F.sum(deaths * share).alias("expected"),
            F.sum(fill_null(variance_term, 0)).alias("variance"),
        )
        .withColumn(
            "chi_square",
            try_divide((col("observed") - col("expected")) ** 2, "variance"),
        )
        .withColumn(
            "p_value",
            apply_distribution_function(chi_square_upper, "chi_square", lit(1)),
        )
    )
