"""Patient-level phenotypes derived from events: cohorts, exposures, baseline conditions and body size.

Events are aggregated per patient before the cohort join, so patients with very many rows are reduced map-side,
before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_distinct, lit

from cohortmill.functions.codes import CodeSet
from cohortmill.functions.dates import days_between
from cohortmill.functions.values import body_mass_index, fill_null
from cohortmill.operators.joins import (
    HotKeys,
    join_features,
    dimension_join,
    lookup_join,
    prefilter_by_cohort,
)
from cohortmill.operators.quantiles import compute_medians
from cohortmill.operators.reshape import pivot_aggregates
from cohortmill.operators.timelines import (
    get_first_per_group,
    first_row,
    descending_date_key,
    join_nearest_event,
)
from cohortmill.runtime import materialize


def diagnosis_date() -> Column:
    """Return the diagnosis date, falling back to the admission date."""
    return coalesce("dx_date", "admit_date")


def integer_bmi(height_col: str) -> Column:
    """Return the recorded BMI, or else the BMI computed from weight and ``height_col``, rounded to a whole number."""
    return F.round(coalesce("original_bmi", body_mass_index("wt", height_col)))


def normalise_coded_events(events: DataFrame, prefix: str) -> DataFrame:
    """Map diagnoses (prefix ``dx``) or procedures (``px``) to a common schema: patid, code, code_type and date."""
    return events.select(
        "patid",
        col(prefix).alias("code"),
        col(f"{prefix}_type").alias("code_type"),
        coalesce(f"{prefix}_date", "admit_date").alias("date"),
    )


def build_confirmed_cohort(
    diagnoses: DataFrame, codes: CodeSet, min_dates: int = 2
) -> DataFrame:
    """Select patients coded on at least ``min_dates`` distinct dates, to exclude rule-out diagnoses.

    Returns ``dx_cnt`` and ``index_date`` for each patient.
    """
    return (
        diagnoses.filter(codes.matches("dx"))
        .groupBy("patid")
        .agg(
            count_distinct("dx_date").alias("dx_cnt"),
            F.min("dx_date").alias("index_date"),
        )
        .filter(col("dx_cnt") >= min_dates)
    )


def build_incident_cohort(
    diagnoses: DataFrame, family: CodeSet, subtype: CodeSet, exclusions: CodeSet
) -> DataFrame:
    """Select patients whose first code in a disease family matches the subtype, and who have no exclusion code.

    Returns the first diagnosis (``index_date``, encounterid, enc_type, dx) and ``dx_cnt``, the number of distinct
    dates with a code in the family.
    """
    first_diagnosis = first_row(
        ["index_date", "encounterid", "enc_type", "dx"], ["index_date", "diagnosisid"]
    )
    # Rows outside the family all have exclusion codes. Those patients are dropped, so they cannot affect the result.
    return (
        diagnoses.filter(family.matches("dx") | exclusions.matches("dx"))
        .withColumn("index_date", diagnosis_date())
        .groupBy("patid")
        .agg(
            first_diagnosis.alias("first"),
            count_distinct("index_date").alias("dx_cnt"),
            bool_or(exclusions.matches("dx")).alias("ruled_out"),
        )
        .filter(subtype.matches("first.dx") & ~col("ruled_out"))
        .select("patid", "first.*", "dx_cnt")
    )


def compute_exposure_spans(
    prescriptions: DataFrame, drug_codes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise each patient's orders for the given drugs: count, first and last start date, and days between them.

    ``by`` lists additional grouping columns from the code list, such as drug class.
    """
    orders = prescriptions.select(
        "patid", col("rxnorm_cui").alias("code"), "rx_start_date"
    )
    first_start = F.min("rx_start_date")
    last_start = F.max("rx_start_date")
    return (
        dimension_join(orders, drug_codes.select("code", *by).distinct(), ["code"])
        .groupBy("patid", *by)
        .agg(
            count("*").alias("n_orders"),
            first_start.alias("first_start"),
            last_start.alias("last_start"),
            fill_null(days_between(first_start, last_start), 0).alias("duration_days"),
        )
    )


def compute_comorbidity_index(
    cohort: DataFrame, events: DataFrame, code_map: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Compute the ``cci_tot`` score and a flag per comorbidity group from events up to each patient's ``index_date``.

    ``code_map`` has code, code_type, label and score; ``flags`` maps output columns to labels. Each group contributes
    its highest matched score once.
    """
    code_lookup = code_map.dropna(subset=["label"]).distinct()
    matched = dimension_join(
        prefilter_by_cohort(events, cohort), code_lookup, ["code", "code_type"]
    )
    baseline = (
        matched.groupBy("patid", "label", "score")
        .agg(F.min("date").alias("onset"))
        .join(cohort.select("patid", "index_date"), "patid")
        .filter(col("onset") <= col("index_date"))
        .groupBy("patid", "label")
        .agg(F.max("score").alias("score"))
    )
    scores = baseline.groupBy("patid").agg(
        F.sum("score").alias("cci_tot"), *pivot_aggregates("label", lit(1), flags)
    )
    return join_features(
        cohort.select("patid"), scores, defaults=dict.fromkeys(["cci_tot", *flags], 0)
    )


def get_latest_dates_by_label(
    events: DataFrame,
    code_map: DataFrame,
    columns: Mapping[str, str],
    on: Sequence[str] = ("code", "code_type"),
) -> DataFrame:
    """Return each patient's latest event date per code label. ``columns`` maps output columns to labels."""
    codes = (
        code_map.filter(col("label").isin(list(columns.values())))
        .select(*on, "label")
        .distinct()
    )
    return (
        dimension_join(events, codes, on)
        .groupBy("patid")
        .agg(*pivot_aggregates("label", col("date"), columns))
    )


def get_latest_observations(
    cohort: DataFrame,
    observations: DataFrame,
    columns: Mapping[str, str],
    lookback_days: int,
) -> DataFrame:
    """Return the text of each patient's latest flowsheet entry per name, unless it predates the look-back window.

    ``columns`` maps output columns to entry names. The look-back is measured from the cohort's ``index_date``.
    """
    filtered = observations.filter(col("raw_obsclin_name").isin(list(columns.values())))
    entries = filtered.select(
        "patid", "raw_obsclin_name", "obsclin_date", "obsclinid", "obsclin_result_text"
    )
    order = [descending_date_key("obsclin_date"), "obsclinid"]
    return (
        get_first_per_group(
            prefilter_by_cohort(entries, cohort), ["patid", "raw_obsclin_name"], order
        )
        .join(cohort.select("patid", "index_date"), "patid")
        .filter(days_between("obsclin_date", "index_date") <= lookback_days)
        .groupBy("patid")
        .agg(*pivot_aggregates("raw_obsclin_name", col("obsclin_result_text"), columns))
    )


def with_body_size(
    spine: DataFrame,
    anchor: Column | str,
    vitals: DataFrame,
    earlier_only: bool = False,
) -> DataFrame:
    """Add the patient's median ``ht``, and the ``wt`` and ``bmi`` of the vitals record nearest the anchor date.

    The nearest record is used even if both values are null. See ``join_nearest_event`` for ``earlier_only``.
    """
    readings = vitals.select(
        "patid", "vitalid", "measure_date", "ht", "wt", "original_bmi"
    )
    readings = materialize(
        lookup_join(readings, spine.select("patid"), ["patid"], "left_semi")
    )
    nearest = join_nearest_event(
        spine, anchor, readings.drop("ht"), "measure_date", "vitalid", earlier_only
    )
    with_height = join_features(
        nearest,
        compute_medians(readings, "ht", ["patid"], "ht", HotKeys(readings, ["patid"])),
    )
    return with_height.select(
        *spine.columns, "ht", "wt", integer_bmi("ht").alias("bmi")
    )
