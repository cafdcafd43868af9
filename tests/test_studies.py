"""Tests for the sepsis, midlife, delivery and diabetes studies (hand-computed synthetic cases) and their models."""

import numpy as np
import pytest

from cohortmill.plans.analysis.description import table_one
from cohortmill.plans.analysis.regression import logistic_odds_ratios
from cohortmill.plans.studies.biomarkers import midlife_biomarker_study
from cohortmill.plans.studies.blood_cultures import blood_culture_sepsis_study
from cohortmill.plans.studies.deliveries import delivery_rurality_study
from cohortmill.plans.studies.diabetes import diabetes_rurality_study
from cohortmill.plans.studies.outcome_models import study_outcome_models
from tests import textbook
from tests.support import (
    assert_close,
    parse_date,
    to_indexed_pandas,
    read_output,
    collect_sorted_rows,
    sample_release_path,
    write_release,
)

AREA_LOOKUP_ROWS = [
    {"list_name": "adi", "code": "290010001001", "label": "8"},
    {"list_name": "ruca", "code": "29001000100", "score": 1},
    {"list_name": "county", "code": "29001", "label": "Fully FORHP Rural"},
]
HOME_GEOCODE = {
    "fips_block_group_id_2020": "290010001001",
    "fips_tract_id_2020": "29001000100",
}


def test_sepsis_window_spans_last_result_date_through_two_days_later(spark, tmp_path):
    sepsis_days = {
        "before": 4,
        "same_day": 5,
        "two_days": 7,
        "three_days": 8,
        "after_fungal": 21,
        "first_result": 3,
    }
    encounters = [
        {"patid": patid, "encounterid": patid, "admit_date": "2023-03-01"}
        for patid in sepsis_days
    ]
    cultures = [(patid, "600-7", 5) for patid in sepsis_days]
    cultures += [("after_fungal", "601-5", 20), ("first_result", "600-7", 3)]
    specimen_fields = {
        "lab_order_date": "2023-03-02",
        "specimen_date": "2023-03-02",
        "specimen_time": "08:00",
    }
    release = write_release(
        tmp_path,
        demographic=[
            {"patid": patid, "birth_date": "2005-12-31"} for patid in sepsis_days
        ],
        encounter=[
            {**enc, "enc_type": "ED", "admitting_source": "HO"} for enc in encounters
        ],
        procedure_event=[
            {**enc, "px": code} for enc in encounters for code in ("87040", "87104")
        ],
        lab_result=[
            {
                "patid": patid,
                "encounterid": patid,
                "lab_loinc": code,
                "result_date": parse_date("2023-02-28", day),
                **specimen_fields,
            }
            for patid, code, day in cultures
        ],
        diagnosis=[
            {
                **enc,
                "dx": "A41.9",
                "dx_date": parse_date("2023-02-28", sepsis_days[enc["patid"]]),
            }
            for enc in encounters
        ],
        ref_lookup=[
            {"list_name": "lab_path", "code": "LOINC:600-7", "label": "/A18166817/"},
            {"list_name": "lab_path", "code": "LOINC:601-5", "label": "/A18360666/"},
        ],
    )
    study_df = blood_culture_sepsis_study(spark, release)
    assert collect_sorted_rows(
        study_df,
        "patid",
        "bc_type",
        "age_at_enc",
        "tat_order_rslt_day",
        "sepsis_48h_ind",
    ) == [
        ("after_fungal", "b", 18, 3, 1),
        ("after_fungal", "f", 18, 18, 1),
        ("before", "b", 18, 3, 0),
        ("first_result", "b", 18, 4, 0),
        ("same_day", "b", 18, 3, 1),
        ("three_days", "b", 18, 3, 0),
        ("two_days", "b", 18, 3, 1),
    ]


def test_midlife_study_uses_latest_measurement_and_breaks_ties_by_highest_value(
    spark, tmp_path
):
    sbp_readings = {
        "tied": [("2010-05-05", 120), ("2010-05-05", 135), ("2011-01-01", 100)],
        "recovered": [("2005-01-01", 180), ("2006-01-01", 129)],
        "raised_early": [("1989-12-31", 130), ("1990-01-01", 130)],
    }
    release = write_release(
        tmp_path,
        demographic=[
            {"patid": patid, "birth_date": "1950-06-30"} for patid in sbp_readings
        ],
        vital=[
            {"patid": patid, "measure_date": date, "systolic": sbp}
            for patid in sbp_readings
            for date, sbp in sbp_readings[patid]
        ],
        lab_result=[
            {
                "patid": patid,
                "lab_loinc": code,
                "result_num": value,
                "specimen_date": "2000-01-01",
            }
            for patid in sbp_readings
            for code, value in [("4548-4", 6.5), ("2089-1", 129.9)]
        ],
        prescribing=[
            {"patid": "tied", "rxnorm_cui": code, "rx_start_date": date}
            for code, date in [("1", "2000-01-01"), ("2", "1999-12-31")]
        ],
        death=[
            {"patid": "tied", "death_date": "2025-12-31"},
            {"patid": "raised_early", "death_date": "2026-01-01"},
        ],
        ref_lookup=[
            {"list_name": "drug_class", "code": cui, "label": drug_class}
            for cui, drug_class in zip("12", ["AHD", "LLD"])
        ],
    )
    assert collect_sorted_rows(midlife_biomarker_study(spark, release)) == [
        ("raised_early", 40, None, 130, 6.5, 129.9, 0, 1, 1, 0, 0, 0, 0, "None", 0, 1),
        ("tied", 50, None, 135, 6.5, 129.9, 0, 1, 1, 0, 1, 0, 0, "Single", 1, 0),
    ]


def test_pre_pregnancy_bmi_is_measured_at_least_270_days_before_delivery(
    spark, tmp_path
):
    bmi_readings = {
        "on_the_bound": {400: 20.0, 270: 24.5, 269: 30.0},
        "only_in_pregnancy": {269: 30.0},
    }
    admission_fields = {"enc_type": "IP", "admit_date": "2020-10-01", "dx_type": "10"}
    release = write_release(
        tmp_path,
        demographic=[
            {"patid": patid, "birth_date": "1990-12-31", "sex": "F"}
            for patid in bmi_readings
        ],
        diagnosis=[
            {"patid": patid, "encounterid": patid, "dx": code, **admission_fields}
            for patid in bmi_readings
            for code in ("O82", "Z37.0")
        ],
        vital=[
            {
                "patid": patid,
                "measure_date": parse_date("2020-10-01", -days_before),
                "original_bmi": bmi,
            }
            for patid in bmi_readings
            for days_before, bmi in bmi_readings[patid].items()
        ],
        geocoded_address=[{"patid": patid, **HOME_GEOCODE} for patid in bmi_readings],
        ref_lookup=AREA_LOOKUP_ROWS,
    )
    study_df = delivery_rurality_study(spark, release)
    assert collect_sorted_rows(study_df) == [
        ("on_the_bound", 1, "c", 30, None, None, 25, "8", "high", 0, 1)
    ]


def test_hba1c_window_uses_calendar_months(spark, tmp_path):
    hba1c_results = {
        "first_day": {"2020-01-01": 7.1},
        "last_day": {"2020-09-30": 7.2},
        "outside": {"2019-12-31": 7.3, "2020-10-01": 7.4},
        "same_month_wins": {"2020-06-01": 7.5, "2020-05-01": 7.6},
        "lowest_id_wins": {"2020-04-01": 7.7, "2020-06-01": 7.8},
    }
    release = write_release(
        tmp_path,
        demographic=[
            {"patid": patid, "birth_date": "1970-12-31"} for patid in hba1c_results
        ],
        diagnosis=[
            {"patid": patid, "dx": "E11.9", "dx_date": "2020-05-31"}
            for patid in hba1c_results
        ],
        lab_result=[
            {
                "patid": patid,
                "raw_lab_name": "Hemoglobin A1C",
                "specimen_date": date,
                "result_num": value,
            }
            for patid in hba1c_results
            for date, value in hba1c_results[patid].items()
        ],
        geocoded_address=[{"patid": patid, **HOME_GEOCODE} for patid in hba1c_results],
        ref_lookup=AREA_LOOKUP_ROWS,
    )
    assert collect_sorted_rows(
        diabetes_rurality_study(spark, release), "patid", "age_at_t2dm", "hba1c"
    ) == [
        ("first_day", 50, 7.1),
        ("last_day", 50, 7.2),
        ("lowest_id_wins", 50, 7.7),
        ("same_month_wins", 50, 7.6),
    ]


@pytest.fixture(scope="module")
def modelled(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("studies")
    return output_dir, to_indexed_pandas(
        study_outcome_models(spark, sample_release_path("sf0.1"), output_dir),
        "study",
        "term",
    )


def add_indicator_columns(pdf, column: str, indicator_levels: dict[str, str]):
    non_missing = pdf[pdf[column] != "NI"]
    return non_missing.assign(
        **{
            name: (non_missing[column] == level) * 1
            for name, level in indicator_levels.items()
        }
    )


def test_study_models_match_reference_fits_on_saved_tables(modelled):
    output_dir, actual = modelled
    sepsis, midlife = (
        read_output(output_dir, f"{name}_study")
        for name in ("blood_culture_sepsis", "midlife_biomarker")
    )
    midlife = add_indicator_columns(
        midlife[midlife.excluded == 0],
        "med_cnt_grp",
        {"med_single": "Single", "med_multi": "Multi"},
    )
    adi_levels = {"adi_mid": "mid", "adi_high": "high"}
    delivery, diabetes = (
        add_indicator_columns(
            read_output(output_dir, f"{name}_rurality_study"),
            "adi_staterank_grp",
            adi_levels,
        )
        for name in ("delivery", "diabetes")
    )
    for study, pdf, outcome, terms in [
        ("sepsis", sepsis, "sepsis_48h_ind", ["tat_order_rslt_day", "age_at_enc"]),
        ("midlife", midlife, "premat_dth", ["med_single", "med_multi", "index_age"]),
        (
            "delivery",
            delivery,
            "deliv_method == 'c'",
            ["rural_ruca", *adi_levels, "age_at_deliv", "bmi"],
        ),
    ]:
        pdf, coefficients = (
            pdf.dropna(subset=terms),
            actual.loc[study].loc[["intercept", *terms]],
        )
        fit = textbook.logistic(
            textbook.build_design_matrix(pdf, terms), pdf.eval(outcome)
        )
        assert_close(
            coefficients.T,
            [[len(pdf)] * len(coefficients), fit.beta, fit.errors, fit.p_values],
            1e-6,
        )
        assert_close(
            read_output(output_dir, f"{study}_coefficients").odds_ratio.max(),
            np.exp(fit.beta).max(),
            1e-6,
        )
        assert set(read_output(output_dir, f"{study}_baseline_tests").variable) >= set(
            terms
        )

    terms = ["rural_ruca", *adi_levels, "age_at_t2dm"]
    pdf, coefficients = (
        diabetes.dropna(subset=["hba1c", *terms]),
        actual.loc["diabetes"].loc[["intercept", *terms]],
    )
    x = textbook.build_design_matrix(pdf, terms)
    beta, (rss,), *_ = np.linalg.lstsq(x, pdf.hba1c)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(pdf) - 5))
    assert_close(
        coefficients.T[1:],
        [beta, std_errors, [textbook.t_p(t, len(pdf) - 5) for t in beta / std_errors]],
        1e-6,
    )
    assert set(read_output(output_dir, "delivery_baseline_table").stratum) == {
        "all",
        "c",
        "v",
    }


def test_summary_and_model_jobs_accept_custom_table_and_variables(spark, modelled):
    output_dir = modelled[0]
    table_name = "midlife_biomarker_study"
    indicator_levels = {"med_cnt_grp_Multi": "Multi", "med_cnt_grp_Single": "Single"}
    pdf = add_indicator_columns(
        read_output(output_dir, table_name), "med_cnt_grp", indicator_levels
    )
    beta = textbook.logistic(
        textbook.build_design_matrix(pdf, ["index_age", *indicator_levels]),
        pdf.premat_dth,
    ).beta
    job_kwargs = {
        "table": table_name,
        "numeric": "index_age",
        "categorical": "med_cnt_grp",
    }
    for job in (study_outcome_models, logistic_odds_ratios):
        actual = job(
            spark,
            output_dir,
            outcome="premat_dth",
            reference_levels="med_cnt_grp=None",
            **job_kwargs,
        )
        assert_close(
            to_indexed_pandas(actual, "term").estimate[
                ["intercept", "index_age", *indicator_levels]
            ],
            beta,
            1e-6,
        )
    summary = to_indexed_pandas(
        table_one(spark, output_dir, stratum="med_cnt_grp", **job_kwargs),
        "variable",
        "level",
        "stratum",
    )
    means = pdf.groupby("med_cnt_grp").index_age.mean()
    assert_close(summary["mean"]["index_age"][""][means.index], means)
