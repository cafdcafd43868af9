WITH study AS ${als_mortality_study}, nearest AS (
    SELECT DISTINCT ON (patid) patid, wt, original_bmi
    FROM study JOIN vital USING (patid)
    ORDER BY patid, abs(measure_date - dx_date1) NULLS LAST, vitalid
), coded AS (
    SELECT patid, dx AS code, dx_type AS code_type, coalesce(dx_date, admit_date) AS coded_on FROM diagnosis
    UNION ALL
    SELECT patid, px, px_type, coalesce(px_date, admit_date) FROM procedure_event
), supported AS (
    SELECT patid, list(DISTINCT label) AS kinds
    FROM study JOIN coded USING (patid) JOIN ref_lookup USING (code, code_type)
    WHERE list_name = 'endpoint' AND coded_on >= dx_date1 - 60
    GROUP BY patid
)
SELECT study.*, ht, wt,
       round(coalesce(original_bmi, wt / nullif(ht * ht, 0) * 703)) AS bmi,
       if(list_contains(kinds, 'nutrition-support'), 1, 0) AS nutr_supp,
       if(list_contains(kinds, 'respiratory-support'), 1, 0) AS resp_supp
FROM study
LEFT JOIN (SELECT patid, median(ht) AS ht FROM vital GROUP BY patid) USING (patid)
LEFT JOIN nearest USING (patid)
LEFT JOIN supported USING (patid)
