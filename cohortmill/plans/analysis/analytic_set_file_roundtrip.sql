SELECT unnest(['parquet', 'csv', 'pipe']) AS file_format,
       patid, dx_date1, race, age_at_dx_date1, outcome_date, bmi, lgs, rgs, speech
FROM analytic_set
