"""End-to-end jobs that build the ALS study table from the warehouse tables and analyse it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmill.models.cox import fit_cox_models
from cohortmill.models.forests import ROWS_PER_TREE, BaggingParams, Forest
from cohortmill.models.logistic import logistic, probability
from cohortmill.models.terms import (
    coefficient_table,
    predictor_table,
    predictor_from_table,
    with_ratios,
)
from cohortmill.models.trees import StoppingCriteria
from cohortmill.operators.baseline_table import (
    baseline_table,
    baseline_tests,
    strata_by_arm,
)
from cohortmill.operators.evaluation import compute_auc, compute_roc_curve
from cohortmill.operators.joins import join_features
from cohortmill.operators.phenotypes import with_body_size
from cohortmill.operators.reshape import union_labelled
from cohortmill.operators.survival import with_follow_up
from cohortmill.plans.analysis.variables import (
    DIED_IN_A_YEAR,
    RISK_FACTORS,
    load_source_table,
    load_modelling_cohort,
)
from cohortmill.plans.studies.als import als_analytic_set, impairment_flags
from cohortmill.plans.studies.batch import run_studies
from cohortmill.runtime import run_concurrently
from cohortmill.sources.release import Release
from cohortmill.sources.schemas import COMORBIDITY_FLAGS
from cohortmill.sources.workspace import Workspace

__all__ = [
    "als_warehouse_to_hazard",
    "als_cohort_risk_scoring",
    "saved_forest_scoring",
    "als_severity_comparison",
]


def als_warehouse_to_hazard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the age-adjusted hazard ratio for riluzole from the raw tables.

    The model is fitted to the saved study table, so a run interrupted after extraction resumes from that table.
    If the likelihood has no unique finite maximum, no estimates are reported for any term.
    """
    workspace = Workspace(spark, output)
    study = _load_study_table(Release(spark, source), workspace)
    subjects = with_follow_up(study, "dx_date1", "outcome_date", "outcome_status")
    fits = fit_cox_models(
        subjects, {"age_adjusted": ["riluzole_ind", "age_at_dx_date1"]}
    )
    checked_fits = {name: fit.all_or_nothing() for name, fit in fits.items()}
    coefficients = with_ratios(
        coefficient_table(spark, checked_fits), "hazard_ratio", "hr_low", "hr_high"
    )
    saved = workspace.save("als_hazard_coefficients", coefficients)
    return saved.select("term", "estimate", "std_error", "hazard_ratio", "n", "events")


def als_cohort_risk_scoring(
    spark: SparkSession, source: str, output: str | None = None, cutoff: float = 0.2
) -> DataFrame:
    """Train a one-year mortality model on other sites' patients and externally validate it on the local cohort."""
    release = Release(spark, source)
    workspace = Workspace(spark, output)

    def train_model() -> DataFrame:
        fit = logistic(
            release["analytic_set"],
            "mort_1yr",
            ["riluzole_dur", "riluzole_ind", "age_at_dx_date1"],
        )
        return workspace.save("als_mortality_model", predictor_table(spark, fit))

    model, study = run_concurrently(
        spark, train_model, lambda: _load_study_table(release, workspace)
    )
    scored = study.select(
        "patid",
        "mort_1yr",
        probability(predictor_from_table(model)).alias("probability"),
    )
    scored = scored.withColumn("predicted", (col("probability") >= cutoff).cast("int"))
    scores = workspace.save("als_cohort_risk_scoring", scored)
    workspace.save(
        "als_cohort_auc",
        compute_auc(compute_roc_curve(scores, "mort_1yr", "probability")),
    )
    return scores


def saved_forest_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forest: str = "",
    table: str = "",
    trees: int = 200,
    max_depth: int = 5,
    min_split: int = 10,
    predictors_per_split: int = 0,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 1,
) -> DataFrame:
    """Train and save a random forest for mortality, then reload it to score the local ALS and training cohorts.

    If ``forest`` is the path of a saved model, training is skipped. If ``table`` names a source table, that table is
    scored instead; its outcome column is optional. Saves the scores and each cohort's ROC AUC.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)

    def train_model() -> str:
        bagging = BaggingParams(
            trees,
            StoppingCriteria(max_depth, min_split),
            predictors_per_split,
            rows_per_tree,
            seed,
        )
        workspace.save(
            "mortality_forest",
            bagging.grow(
                load_modelling_cohort(spark, source), DIED_IN_A_YEAR, RISK_FACTORS
            ),
        )
        return workspace.path("mortality_forest")

    def load_cohorts() -> dict[str, DataFrame]:
        if table:
            df = load_source_table(spark, source, table)
            return {
                table: (
                    df
                    if DIED_IN_A_YEAR in df.columns
                    else df.withColumn(DIED_IN_A_YEAR, lit(None))
                )
            }
        study = _load_study_table(release, workspace)
        bmi = with_body_size(
            study.select("patid", "dx_date1"), "dx_date1", release["vital"]
        ).select("patid", "bmi")
        return {
            "training": load_modelling_cohort(spark, source),
            "warehouse": join_features(study, bmi),
        }

    model_path, cohorts = run_concurrently(
        spark, lambda: str(forest) or train_model(), load_cohorts
    )
    risk = (
        Forest.of(spark.read.parquet(model_path), RISK_FACTORS)
        .probability()
        .alias("probability")
    )
    scored = union_labelled(cohorts, "cohort").select(
        "cohort", "patid", col(DIED_IN_A_YEAR).cast("int"), risk
    )
    scores = workspace.save("saved_forest_scoring", scored)
    roc_curves = compute_roc_curve(
        scores.dropna(), DIED_IN_A_YEAR, "probability", ["cohort"]
    )
    workspace.save("saved_forest_auc", compute_auc(roc_curves, ["cohort"]))
    return scores


def als_severity_comparison(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare baseline severity between the warehouse's riluzole users and non-users to check for confounding.

    Tests every comorbidity, impairment and support flag between the arms, and saves the baseline table.
    """
    workspace = Workspace(spark, output)
    patients = als_analytic_set(spark, source, workspace.folder).withColumns(
        impairment_flags()
    )
    numeric = ["age_at_dx_date1", "bmi", "cci_tot"]
    categorical = [
        "sex",
        "race",
        *COMORBIDITY_FLAGS,
        "lgs_weak",
        "rgs_weak",
        "speech_abn",
        "nutr_supp",
        "resp_supp",
    ]
    tables = {
        "als_severity_comparison": baseline_tests(
            patients, numeric, categorical, "riluzole_ind"
        ),
        "als_severity_table": baseline_table(
            patients, numeric, categorical, strata_by_arm("riluzole_ind")
        ),
    }
    return workspace.save_all(tables)[0]


def _load_study_table(release: Release, workspace: Workspace) -> DataFrame:
    return run_studies(release, workspace, ["als_mortality_study"])[
        "als_mortality_study"
    ]
