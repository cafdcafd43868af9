"""ICD-9, ICD-10, CPT, LOINC and encounter type code sets used in the study definitions."""

from cohortmill.functions.codes import CodeSet

# Encounter types. Inpatient includes emergency-to-inpatient admissions; acute care adds emergency visits.
INPATIENT = CodeSet(exact="EI IP")
ACUTE_CARE = CodeSet(exact="ED EI IP")

# Admitting sources that indicate a transfer from another hospital, a nursing home or a rehabilitation facility.
TRANSFER_SOURCES = CodeSet(exact="IP NH RH SN IH")

# Amyotrophic lateral sclerosis, and motor neuron disease of any kind.
ALS = CodeSet(exact="335.20 G12.21")
MOTOR_NEURON_DISEASE = CodeSet(prefixes="335.2 G12.2")

# Hypertensive disease diagnosis codes and office visit procedure codes.
HYPERTENSION = CodeSet(prefixes="I10 I11 I12 I13 I15 I16 401 402 403 404 405")
OFFICE_VISIT = CodeSet(exact="99201 99202 99203 99204 99205 99212 99213 99214 99215")

# Sepsis and bacteraemia.
SEPSIS = CodeSet(prefixes="A40 A41 R78.81")

# Diabetes, uncomplicated type 2 diabetes, and type 1 or gestational diabetes.
DIABETES = CodeSet(prefixes="250 E11")
UNCOMPLICATED_TYPE_2 = CodeSet(prefixes="250.0 E11.9")
TYPE_1_OR_GESTATIONAL = CodeSet(prefixes="E10 O24.4 648.0", patterns="250.%1")

# Delivery methods and birth outcomes.
VAGINAL_DELIVERY = CodeSet(categories="""
        O60 O61 O62 O63 O64 O65 O66 O67 O68 O69 O70 O71 O72 O73 O74 O75 O76 O77 O80
        650 660 661 662 663 664 665""")
CAESAREAN_DELIVERY = CodeSet(prefixes="O82 669.7")
BIRTH_OUTCOME = CodeSet(prefixes="Z37 V27")
SINGLE_LIVE_BIRTH = CodeSet(prefixes="Z37.0 V27.0")

# Delivery exclusion criteria: previous caesarean, breech presentation, multiple birth or stillbirth.
DELIVERY_EXCLUSIONS = {
    "subse_c": CodeSet(prefixes="O34.21 O66.41 654.2"),
    "breech": CodeSet(prefixes="O32.1 O32.2 652"),
    "multi_gestation_stillbirth": CodeSet(prefixes="""
            651
            Z37.1 Z37.2 Z37.3 Z37.4 Z37.5 Z37.6 Z37.7 Z37.9
            V27.1 V27.2 V27.3 V27.4 V27.5 V27.6 V27.7 V27.9"""),
}

# Diseases with a high risk of early mortality, one per line: cancer; heart failure; kidney failure; liver failure;
# chronic lung disease; coronary disease; stroke; neurodegenerative disease.
HIGH_RISK_DISEASE = CodeSet(prefixes="""
        C0 C1 C2 C3 C4 C5 C6 C7 C8 C9 D0 D37 D38 D39 D40 D41 D42 D43 D44 D45 D46 D47 D48 14 15 16 17 18 19 20 23
        I50 428
        N18 Z99.2 585.6
        K72.1 K72.9 571.2 571.5
        J44 J96.1 496 518.83
        I21 I25 410 414
        I63 I69 434 438
        G12.2 335.2 G10 333.4 G20 332 G30 331.0""")

# All diagnosis codes used by the five studies. Batch runs filter out any other diagnoses upstream of the studies.
STUDY_DIAGNOSES = CodeSet.union(
    ALS,
    SEPSIS,
    HIGH_RISK_DISEASE,
    DIABETES,
    TYPE_1_OR_GESTATIONAL,
    VAGINAL_DELIVERY,
    CAESAREAN_DELIVERY,
    SINGLE_LIVE_BIRTH,
    *DELIVERY_EXCLUSIONS.values(),
)

# LOINC codes for lab tests.
HBA1C = CodeSet(
    exact="4548-4 4549-2 17855-8 17856-6 41995-2 59261-8 62388-4 71875-9 54039-3"
)
FASTING_GLUCOSE = CodeSet(
    exact="1558-6 10450-5 1554-5 17865-7 35184-1 101476-0 14770-2 14771-0 76629-5 77145-1"
)
LDL_CHOLESTEROL = CodeSet(
    exact="2089-1 2090-9 22748-8 35198-1 18262-6 49132-4 55440-2 96259-7"
)
SERUM_CREATININE = CodeSet(exact="2160-0 38483-4")
