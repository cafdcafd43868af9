"""Declared schemas of the warehouse tables and of the flat analytic file."""

# Maps each comorbidity flag column to its group label in the comorbidity code list.
COMORBIDITY_FLAGS = {
    "cci_mi": "mi",
    "cci_chf": "chf",
    "cci_pvd": "pvd",
    "cci_dementia": "dementia",
    "cci_cpd": "cpd",
    "cci_rheum": "rheumd",
    "cci_pud": "pud",
    "cci_mld": "mld",
    "cci_diab": "diab",
    "cci_diabwc": "diabwc",
    "cci_hp": "hp",
    "cci_rend": "rend",
    "cci_canc": "canc",
    "cci_msld": "msld",
    "cci_metacanc": "metacanc",
    "cci_cevd": "cevd",
    "cci_aids": "aids",
}

SCHEMAS = {
    "demographic": "patid string, birth_date date, sex string, race string, hispanic string",
    "encounter": """
        encounterid string, patid string, enc_type string, admit_date date, admit_time string,
        discharge_date date, admitting_source string, discharge_disposition string, discharge_status string,
        drg string, facilityid string, facility_type string, facility_location string, load_date date""",
    "diagnosis": """
        diagnosisid bigint, patid string, encounterid string, enc_type string, admit_date date,
        dx string, dx_type string, dx_date date, load_date date""",
    "procedure_event": """
        proceduresid bigint, patid string, encounterid string, admit_date date,
        px string, px_type string, px_date date""",
    "prescribing": """
        prescribingid bigint, patid string, encounterid string, rxnorm_cui string, raw_rx_med_name string,
        rx_order_date date, rx_start_date date, rx_end_date date, rx_dose_ordered double,
        rx_dose_ordered_unit string, rx_dose_form string, rx_refills int, rx_days_supply int,
        rx_frequency string""",
    "lab_result": """
        lab_result_cm_id bigint, patid string, encounterid string, lab_loinc string, raw_lab_name string,
        result_num double, result_unit string, lab_order_date date, specimen_date date, specimen_time string,
        result_date date, result_time string, load_date date""",
    "vital": """
        vitalid bigint, patid string, encounterid string, measure_date date,
        ht double, wt double, original_bmi double, systolic double, diastolic double""",
    "obs_clin": """
        obsclinid bigint, patid string, obsclin_date date, obsclin_code string, raw_obsclin_name string,
        obsclin_result_text string, obsclin_result_num double""",
    "death": "patid string, death_date date",
    "geocoded_address": """
        addressid bigint, patid string, fips_block_group_id_2020 string, fips_tract_id_2020 string,
        address_period_start date, address_period_end date""",
    "ref_lookup": "list_name string, code string, code_type string, label string, score int",
    "analytic_set": f"""
        patid string, dx_date1 date, sex string, race string, ethnicity string, age_at_dx_date1 int,
        riluzole_ind int, riluzole_dur int, outcome_status int, outcome_date date, mort_1yr int,
        ht double, wt double, bmi double, nutr_supp int, resp_supp int, lgs string, rgs string, speech string,
        cci_tot int, {", ".join(name + " int" for name in COMORBIDITY_FLAGS)}""",
}

# Surrogate key column of each table that has one. Duplicate records differ only in this column.
ROW_IDS = {
    "diagnosis": "diagnosisid",
    "procedure_event": "proceduresid",
    "prescribing": "prescribingid",
    "lab_result": "lab_result_cm_id",
    "vital": "vitalid",
    "obs_clin": "obsclinid",
    "geocoded_address": "addressid",
}
