SELECT 'als_mortality_study' AS study, count(*) AS n_rows, count(DISTINCT patid) AS n_patients
FROM ${als_mortality_study}
UNION ALL
SELECT 'blood_culture_sepsis_study', count(*), count(DISTINCT patid) FROM ${blood_culture_sepsis_study}
UNION ALL
SELECT 'midlife_biomarker_study', count(*), count(DISTINCT patid) FROM ${midlife_biomarker_study}
UNION ALL
SELECT 'delivery_rurality_study', count(*), count(DISTINCT patid) FROM ${delivery_rurality_study}
UNION ALL
SELECT 'diabetes_rurality_study', count(*), count(DISTINCT patid) FROM ${diabetes_rurality_study}
