"""Generate a small, schema-valid warehouse of messy test data. All patients, codes and notes are synthetic.

Values are drawn from short lists, so ties and boundary cases are common. The data includes nulls in nullable columns,
resent rows, duplicate facts under different ids, orphaned foreign keys, and skew: one patient has a third of all events.
"""

import math
import random

from cohortmill.sources.schemas import COMORBIDITY_FLAGS, ROW_IDS
from tests.support import parse_date

NEVER_NULL = {"patid", "dx", "px", "load_date", "list_name"}

DIAGNOSIS_SCENARIOS = {
    "als": [
        "G12.21",
        "G12.21",
        "335.20",
        "g12.21",
        "G12.21 ",
        "G12.29",
        "I50.9",
        "C18.9",
        "Z93.1",
        "Z99.11",
        "I10",
    ],
    "birth": "O80 O80 O70.1 O82 650 669.71 O800 O78 Z37.0 Z37.0 Z37.0 V27.0 Z37.2".split(),
    "hard_birth": [
        "O80",
        "O66.41",
        "Z37.0",
        "Z37.0",
        "O34.219",
        "O32.1",
        "651.01",
        "Z37.8",
        "V27.9",
    ],
    "diabetes": ["E11.9", "E11.9", "E11.9", "250.00", "E11.65", "401.1", "I14"],
    "type_1": ["E11.9", "250.00", "250.01", "E10.9", "O24.41", "2501"],
    "sepsis": ["A41.9", "A40.0", "R78.81", "R78.8", "N18.3", "I10", "14", "D49", ""],
}
CLOCK_TIMES = [
    "00:00",
    "10:59",
    "11:00",
    "23:59",
    "07:30",
    "18:05",
    "24:00",
    "0930",
    "",
    "9:30",
    "12:60",
    "11:00\n",
]
ENTRY_NAMES = [
    "LUE Grip Strength",
    "RUE Grip Strength",
    "Characteristics of Speech",
    "lue grip strength",
    "GLASGOW",
]
RATINGS = [
    "Fair",
    "Strong",
    "Weak",
    "Normal",
    "Normal",
    " Fair ",
    "fair",
    "",
    "Fair\t",
    "### Strong###",
    "Slurred",
]
FREE_TEXT = [
    'weak, "very" | see\\note',
    "two\nlines",
    "cr\r\nlf",
    "naïve 握力",
    "\\N",
    '""',
    "ends in \\",
    "#1",
]
LAB_TESTS = [
    *[
        ("4548-4", "A1c"),
        ("17856-6", "HbA1c"),
        (None, "HEMOGLOBIN\nA1C"),
        ("1558-6", "hba1c"),
        ("x", "a1c hemoglob"),
    ],
    *[
        (None, "Fasting plasma Glucose"),
        ("2089-1", "LDL"),
        ("18262-6", "LDL"),
        ("2160-0", "Creatinine"),
    ],
    *[
        ("600-7", "Culture"),
        ("600-7", "Culture"),
        ("601-5", "Culture"),
        ("602-3", "Culture"),
    ],
]
CODE_LISTS = [
    *[
        ("drug_name", "1", "RXNORM", name, None)
        for name in ("Riluzole 50 MG", "RILUZOLE", "RILUZOLE")
    ],
    *[
        ("drug_name", "2", "LOCAL", "riluzole", None),
        ("drug_name", "3", "RXNORM", "Riluz tab", None),
    ],
    *[
        ("drug_name", None, "RXNORM", "riluzole", None),
        ("drug_name", "4", "RXNORM", None, None),
    ],
    *[
        ("drug_class", c, None, label, None)
        for c, label in zip("445566", ["AHD", "AHD", "ADD", "LLD", "X", None])
    ],
    *[("comorbidity", "I50.9", "10", "chf", score) for score in (1, 1, 3, None)],
    *[
        ("comorbidity", "C18.9", "10", label, 2)
        for label in ("canc", "metacanc", "rheumd", "unlisted", None)
    ],
    *[
        ("comorbidity", "I10", "10", "chf", 5),
        ("comorbidity", "I10", "09", "pvd", None),
    ],
    *[("comorbidity", "I10", None, "mi", 1), ("comorbidity", None, "10", "aids", 6)],
    *[
        ("endpoint", code, kind, "nutrition-support", None)
        for code, kind in (("Z93.1", "10"), ("43246", "CH"))
    ],
    *[
        ("endpoint", "Z99.11", "10", label, None)
        for label in ("respiratory-support", "mobility-support")
    ],
    *[
        ("lab_path", f"LOINC:{code}", None, "\\A18166817\\", None)
        for code in ("600-7", "600-7", "602-3")
    ],
    *[
        ("lab_path", code, None, "\\A18360666\\", None)
        for code in ("LOINC:601-5", "LOINC:602-3", "LOCAL:600-7", None)
    ],
    *[
        ("adi", f"b{i}", None, r, None)
        for i, r in zip("11233456", ["10", "9", "GQ", "2", "PH", "QDI", None, "5"])
    ],
    *[
        ("ruca", f"2900{i}000100", None, None, score)
        for i, score in ((1, 1), (1, None), (2, 1), (2, 0), (3, None))
    ],
    *[
        ("county", code, None, "Fully FORHP Rural", None)
        for code in ("29001", "29001", None)
    ],
    *[
        ("county", code, None, "Not Fully FORHP Rural", None)
        for code in ("29001", "29002")
    ],
]


def make_messy_tables(seed: int, num_patients: int = 120) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    patids = [f"P{i}" for i in range(num_patients)]
    scenarios = {patid: pick(list(DIAGNOSIS_SCENARIOS)) for patid in patids}
    anchor_dates = [
        "2009-12-31",
        "2013-12-31",
        "2019-01-31",
        "2021-06-29",
        "2022-12-31",
        "2024-11-30",
        "2025-06-30",
    ]
    anchor_by_patid = {patid: pick(anchor_dates) for patid in patids}

    def pick_skewed_patid() -> str:
        return patids[0] if rng.random() < 1 / 3 else pick(patids)

    def pick_event_date(patid: str) -> object:
        return parse_date(
            anchor_by_patid[patid],
            pick(
                [-4000, -400, -270, -269, -61, -60, -1, 0, 0, 1, 2, 211, 212, 365, 424]
            ),
        )

    def jitter_date(date: object, *day_offsets: int) -> object:
        return parse_date(str(date), pick(day_offsets))

    visits = []
    for i in range(8 * num_patients):
        patid = pick_skewed_patid()
        admit_date = (
            pick_event_date(patid)
            if rng.random() < 0.98
            else pick([parse_date("1900-01-01"), parse_date("2070-05-05")])
        )
        visits.append(
            {
                "encounterid": f"E{i}",
                "patid": patid,
                "enc_type": pick(["IP", "IP", "EI", "ED", "AV", "ip"]),
                "admit_date": admit_date,
                "admit_time": pick(CLOCK_TIMES),
                "discharge_date": jitter_date(admit_date, -1, 0, 1, 2, 9),
                "admitting_source": pick(["HO", "HO", "ED", "NH", ""]),
                "facilityid": pick(["F1", "F2"]),
                "facility_location": pick(["652", "063"]),
                "load_date": jitter_date(admit_date, -1, 0, 1, 31, 800),
            }
        )

    def make_diagnosis(visit: dict) -> dict:
        codes = DIAGNOSIS_SCENARIOS[
            (
                scenarios[visit["patid"]]
                if visit["patid"] != patids[0]
                else pick(list(DIAGNOSIS_SCENARIOS))
            )
        ]
        dates = {
            "dx_date": jitter_date(visit["admit_date"], 0, 0, 1, 2, 3, 5),
            "load_date": visit["load_date"],
        }
        visit_fields = {
            "enc_type": visit["enc_type"],
            "admit_date": visit["admit_date"],
        }
        return {
            "dx": pick(codes),
            "dx_type": pick(["10"] * 6 + ["09"]),
            **visit_fields,
            **dates,
        }

    def make_procedure(visit: dict) -> dict:
        code = pick(["87040", "87040", "87104", "99213", "99211", "43246", "87040 "])
        dates = {
            "admit_date": jitter_date(visit["admit_date"], 0, 0, 0, 1),
            "px_date": jitter_date(visit["admit_date"], 0, 1),
        }
        return {"px": code, "px_type": pick(["CH", "CH", "OT"]), **dates}

    def make_prescription(visit: dict) -> dict:
        return {
            "rxnorm_cui": pick("1234567"),
            "raw_rx_med_name": pick(
                ["RiLuZ 50", "aspirin", "aspirin", "x" * 3000 + "riluzole"]
            ),
            "rx_order_date": visit["admit_date"],
            "rx_start_date": jitter_date(visit["admit_date"], -3, 0, 30),
            "rx_dose_ordered": pick([50.0, 100.0]),
            "rx_refills": pick([0, 3]),
        }

    def make_lab_result(visit: dict) -> dict:
        code, name = pick(LAB_TESTS)
        return {
            "lab_loinc": code,
            "raw_lab_name": name,
            "result_num": pick(
                [
                    4.0,
                    4.1,
                    6.4,
                    6.5,
                    6.5,
                    7.0,
                    5.5,
                    129.0,
                    130.0,
                    9999.0,
                    -1.0,
                    rng.gauss(6, 1),
                ]
            ),
            "result_unit": pick(["%", "mg/dL"]),
            "lab_order_date": jitter_date(visit["admit_date"], -1, 0, 1),
            "specimen_date": jitter_date(visit["admit_date"], 0, 0, 1, 125, 155),
            "specimen_time": pick(CLOCK_TIMES),
            "result_date": jitter_date(visit["admit_date"], -1, 0, 1, 3),
            "result_time": pick(CLOCK_TIMES),
            "load_date": visit["load_date"],
        }

    def make_vital(visit: dict) -> dict:
        return {
            "measure_date": visit["admit_date"],
            "ht": pick([0.0, 64.0, 65.5, 70.0, 170.0, None]),
            "wt": pick([120.0, 180.5, 250.0, round(rng.gauss(170, 30), 1), None, None]),
            "original_bmi": pick(
                [0.0, 18.5, 24.5, 25.0, 29.5, 30.0, 41.0, round(rng.gauss(28, 5), 2)]
                + [None] * 3
            ),
            "systolic": (
                999.0
                if rng.random() < 0.02
                else pick([110.0, 129.0, 130.0, 139.0, 140.0, 160.0])
            ),
            "diastolic": pick([70.0, 90.0]),
        }

    def make_observation(patid: str) -> dict:
        name = pick(ENTRY_NAMES)
        return {
            "obsclin_date": pick_event_date(patid),
            "raw_obsclin_name": name,
            "obsclin_result_text": pick(RATINGS),
        }

    def make_address(patid: str) -> dict:
        tract = f"{pick(['29', '29', '29', '17'])}00{pick('1234')}000100"
        fips_codes = {
            "fips_block_group_id_2020": f"b{pick('1112334566')}",
            "fips_tract_id_2020": tract,
        }
        return {"address_period_start": pick_event_date(patid), **fips_codes}

    def inject_nulls(row: dict, exclude: tuple[str, ...] = ()) -> dict:
        return {
            k: v if k in NEVER_NULL or k in exclude or rng.random() > 0.06 else None
            for k, v in row.items()
        }

    def make_visit_rows(factory, rows_per_patient: int) -> list[dict]:
        sampled_visits = (pick(visits) for _ in range(rows_per_patient * num_patients))
        return [
            {"patid": v["patid"], "encounterid": v["encounterid"], **factory(v)}
            for v in sampled_visits
        ]

    def make_patient_rows(factory, rows_per_patient: int) -> list[dict]:
        return [
            {"patid": patid, **factory(patid)}
            for patid in (
                pick_skewed_patid() for _ in range(rows_per_patient * num_patients)
            )
        ]

    tables = {
        "diagnosis": make_visit_rows(make_diagnosis, 30),
        "procedure_event": make_visit_rows(make_procedure, 14),
        "prescribing": make_visit_rows(make_prescription, 8),
        "lab_result": make_visit_rows(make_lab_result, 24),
        "vital": make_visit_rows(make_vital, 14),
        "obs_clin": make_patient_rows(make_observation, 12),
        "geocoded_address": make_patient_rows(make_address, 5),
    }
    for name, rows in tables.items():
        rows = [inject_nulls(row) for row in rows]
        rows += rng.sample(rows, len(rows) // 20)
        ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
        rows = [{ROW_IDS[name]: row_id, **row} for row_id, row in zip(ids, rows)]
        has_resent_rows = name in ("diagnosis", "lab_result", "geocoded_address")
        tables[name] = rows + rng.sample(rows, len(rows) // 10 * has_resent_rows)

    def make_demographic(patid: str) -> dict:
        birth_date = parse_date(
            anchor_by_patid[patid],
            -round(365.25 * pick([9, 18, 19, 30, 40, 41, 45, 52, 60, 61, 75, 76])),
        )
        codes = {
            "sex": pick("FFFM"),
            "race": pick(["05"] * 5 + ["03", "02", "07", "UN", "NI"]),
            "hispanic": pick("YN"),
        }
        return inject_nulls({"patid": patid, "birth_date": birth_date, **codes})

    return tables | {
        "demographic": [make_demographic(patid) for patid in patids[:-5]]
        + [{"patid": "never seen"}],
        "encounter": [
            inject_nulls(visit, ("encounterid", "admit_date")) for visit in visits[20:]
        ],
        "death": [
            inject_nulls(row)
            for row in make_patient_rows(
                lambda patid: {"death_date": pick_event_date(patid)}, 1
            )
        ]
        * 2,
        "ref_lookup": [
            dict(zip(["list_name", "code", "code_type", "label", "score"], row))
            for row in CODE_LISTS
        ],
        "analytic_set": [make_analytic_row(rng, i) for i in range(4 * num_patients)],
    }


def make_analytic_row(rng: random.Random, index: int) -> dict:
    """Generate one patient row of the analytic set. About a third of the rows are identical except for their id."""
    row_rng = random.Random(0) if rng.random() < 1 / 3 else rng
    pick = row_rng.choice

    def draw_bernoulli(log_odds: float) -> int:
        return int(row_rng.random() < 1 / (1 + math.exp(-log_odds)))

    def maybe_null(value: object, null_rate: float = 0.06) -> object:
        return value if row_rng is not rng or row_rng.random() > null_rate else None

    age = row_rng.randint(58, 82)
    nutrition_support = draw_bernoulli(-1)
    treated = draw_bernoulli(nutrition_support - 0.8)
    dx_date = parse_date("2015-01-01", row_rng.randrange(900))
    follow_up_days = pick(
        [
            -5,
            0,
            1,
            365,
            366,
            1461,
            30 * row_rng.randint(1, 70),
            30 * row_rng.randint(1, 100 - age),
        ]
    )
    flags = {
        name: draw_bernoulli(-3 + i / 8) for i, name in enumerate(COMORBIDITY_FLAGS)
    }
    return {
        "patid": f"S{index * 7919 % 10007}",
        "dx_date1": dx_date,
        "sex": maybe_null(pick(["F", "F", "M", "M", "UN"])),
        "race": maybe_null(pick(["05", "05", "03", "OT", "UN", "a.b `c`"])),
        "ethnicity": maybe_null(pick(["N", "N", "Y"])),
        "age_at_dx_date1": maybe_null(age),
        "riluzole_ind": treated,
        "riluzole_dur": treated * pick([0, 30, 90, row_rng.randrange(700)]),
        "outcome_status": draw_bernoulli(0.4),
        "outcome_date": maybe_null(parse_date(str(dx_date), follow_up_days)),
        "mort_1yr": draw_bernoulli((age - 75) / 10),
        "ht": maybe_null(pick([62.0, 66.5, 70.0, 172.0])),
        "wt": maybe_null(round(row_rng.gauss(165, 25), 1)),
        "bmi": maybe_null(
            (
                pick([0.0, -1.0, 90.0])
                if row_rng.random() < 0.02
                else round(row_rng.gauss(27 - 3 * nutrition_support, 3), 1)
            ),
            0.25,
        ),
        "nutr_supp": nutrition_support,
        "resp_supp": draw_bernoulli(-1),
        **{name: pick(RATINGS * 3 + FREE_TEXT) for name in ("lgs", "rgs", "speech")},
        "cci_tot": sum(flags.values()),
        **flags,
    }
