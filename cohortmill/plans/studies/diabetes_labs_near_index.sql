WITH onsets AS (
    SELECT patid, min(coalesce(dx_date, admit_date)) AS onset
    FROM diagnosis
    WHERE dx[:3] IN ('250', 'E11')
    GROUP BY patid
), results AS (
    SELECT *, 'hba1c' AS test FROM lab_result
    WHERE lab_loinc IN split('4548-4 4549-2 17855-8 17856-6 41995-2 59261-8 62388-4 71875-9 54039-3', ' ')
       OR raw_lab_name ILIKE '%hba1c%' OR raw_lab_name ILIKE '%hemoglob%a1c%'
    UNION
    SELECT *, 'fbg' FROM lab_result
    WHERE lab_loinc IN split('1558-6 10450-5 1554-5 17865-7 35184-1 101476-0 14770-2 14771-0 76629-5 77145-1', ' ')
       OR raw_lab_name ILIKE '%fasting%glucose%'
)
SELECT lab_result_cm_id, test, patid, result_num, result_unit,
       date_diff('month', onset, coalesce(specimen_date, result_date, lab_order_date))::INT AS month_dx1_lab,
       row_number() OVER (PARTITION BY patid, test ORDER BY abs(month_dx1_lab), lab_result_cm_id)::INT AS closeness
FROM results JOIN onsets USING (patid)
WHERE month_dx1_lab BETWEEN -4 AND 4
