SELECT list_name, label,
       count(DISTINCT (code, code_type)) FILTER (code IS NOT NULL AND code_type IS NOT NULL) AS n_codes,
       count(DISTINCT (code, code_type)) FILTER (dx IS NOT NULL) AS n_codes_used,
       count(DISTINCT diagnosisid) AS n_diagnoses,
       count(DISTINCT patid) AS n_patients
FROM ref_lookup LEFT JOIN diagnosis ON dx = code AND dx_type = code_type
WHERE list_name IN ('comorbidity', 'endpoint') AND label IS NOT NULL
GROUP BY list_name, label
