WITH cultures AS (
    SELECT patid, encounterid, bc_type, sum(tat_order_rslt_day)::BIGINT AS waited, max(result_date) AS resulted
    FROM ${culture_turnaround_times}
    GROUP BY ALL
), septic AS (
    SELECT DISTINCT patid, encounterid, 1 AS found
    FROM cultures JOIN diagnosis USING (patid, encounterid)
    WHERE regexp_matches(dx, '^(A40|A41|R78\.81)') AND dx_date - resulted BETWEEN 0 AND 2
)
SELECT patid, encounterid, bc_type, (year(admit_date) - year(birth_date))::INT AS age_at_enc, sex, race, hispanic,
       facility_location, waited AS tat_order_rslt_day, coalesce(found, 0) AS sepsis_48h_ind
FROM cultures
JOIN encounter USING (patid, encounterid)
JOIN demographic USING (patid)
LEFT JOIN septic USING (patid, encounterid)
WHERE enc_type IN ('ED', 'EI', 'IP')
  AND admit_date BETWEEN DATE '2021-06-30' AND DATE '2025-06-30'
  AND admitting_source NOT IN ('IP', 'NH', 'RH', 'SN', 'IH')
  AND age_at_enc >= 18
