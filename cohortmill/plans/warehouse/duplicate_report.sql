WITH entries(table_name, patid, row_id, fact) AS (
    SELECT 'diagnosis', patid, diagnosisid, json_array(*COLUMNS(* EXCLUDE diagnosisid)) FROM diagnosis
    UNION ALL
    SELECT 'lab_result', patid, lab_result_cm_id, json_array(*COLUMNS(* EXCLUDE lab_result_cm_id)) FROM lab_result
    UNION ALL
    SELECT 'vital', patid, vitalid, json_array(*COLUMNS(* EXCLUDE vitalid)) FROM vital
    UNION ALL
    SELECT 'prescribing', patid, prescribingid, json_array(*COLUMNS(* EXCLUDE prescribingid)) FROM prescribing
    UNION ALL
    SELECT 'death', patid, 0, json_array(*COLUMNS(*)) FROM death
    UNION ALL
    SELECT 'analytic_set', patid, 0, json_array(*COLUMNS(*)) FROM analytic_set
)
SELECT table_name, count(*) AS n_rows,
       count(DISTINCT (row_id, fact)) AS n_distinct_rows,
       count(DISTINCT fact) AS n_distinct_facts,
       count(DISTINCT patid) AS n_patients,
       count(DISTINCT patid) FILTER (own_rows > 1) AS n_repeat_patients,
       max(own_rows) AS max_rows_per_patient
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, patid) AS own_rows FROM entries)
GROUP BY table_name
