WITH heights AS (
    SELECT patid, median(ht) AS h
    FROM vital JOIN demographic USING (patid)
    WHERE ht > 0 AND year(measure_date) - year(birth_date) > 18
    GROUP BY patid
), tests AS (
    SELECT 'A1C' AS marker, 6.5 AS raised_from,
           unnest(split('4548-4 4549-2 17855-8 17856-6 41995-2 59261-8 62388-4 71875-9 54039-3', ' ')) AS lab_loinc
    UNION ALL
    SELECT 'LDL', 130, unnest(split('2089-1 2090-9 22748-8 35198-1 18262-6 49132-4 55440-2 96259-7', ' '))
), readings(patid, bmk_type, bmk_date, result_num, result_unit, raised_from) AS (
    SELECT patid, marker, coalesce(specimen_date, lab_order_date, result_date), result_num, result_unit, raised_from
    FROM lab_result JOIN tests USING (lab_loinc)
    UNION
    SELECT patid, 'SBP', measure_date, systolic, 'mmHg', 130 FROM vital
    UNION
    SELECT patid, 'BMI', measure_date, round(coalesce(original_bmi, wt / (h * h) * 703)), 'ratio', 30
    FROM vital JOIN heights USING (patid)
)
SELECT patid, bmk_type, bmk_date, result_num, result_unit,
       (result_num >= raised_from)::INT AS elevated_ind,
       (year(bmk_date) - year(birth_date))::INT AS age_at_bmk
FROM readings JOIN demographic USING (patid)
WHERE result_num IS NOT NULL
