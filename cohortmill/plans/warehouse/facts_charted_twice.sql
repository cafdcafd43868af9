SELECT vitalid AS row_id, patid, min(vitalid) OVER fact AS first_id, count(*) OVER fact AS n_copies
FROM vital
WINDOW fact AS (PARTITION BY patid, encounterid, measure_date, ht, wt, original_bmi, systolic, diastolic)
QUALIFY n_copies > 1
