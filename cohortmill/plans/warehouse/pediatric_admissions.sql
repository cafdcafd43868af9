SELECT encounterid, patid, birth_date, admit_date, discharge_date, (admit_date - birth_date) / 365.25 AS age_at_admit
FROM encounter JOIN demographic USING (patid)
WHERE enc_type IN ('IP', 'EI') AND age_at_admit < 18
