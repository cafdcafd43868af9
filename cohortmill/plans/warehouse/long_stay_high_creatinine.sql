SELECT encounterid, patid, (discharge_date - admit_date)::INT AS los_days,
       count(DISTINCT lab_result_cm_id) AS n_high, max(result_num) AS max_creatinine
FROM encounter JOIN lab_result USING (patid, encounterid)
WHERE enc_type IN ('IP', 'EI') AND los_days >= 2 AND lab_loinc IN ('2160-0', '38483-4') AND result_num > 4
GROUP BY ALL
