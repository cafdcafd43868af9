WITH results AS (SELECT DISTINCT lab_result_cm_id, lab_loinc, result_num FROM lab_result), quartiles AS (
    SELECT lab_loinc, quantile_cont(result_num, 0.25) AS q1, quantile_cont(result_num, 0.75) AS q3
    FROM results
    GROUP BY lab_loinc
)
SELECT lab_result_cm_id, lab_loinc, result_num,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       if(result_num < q1, 'low', 'high') AS side
FROM results JOIN quartiles USING (lab_loinc)
WHERE result_num < lower_fence - 1e-9 OR result_num > upper_fence + 1e-9
