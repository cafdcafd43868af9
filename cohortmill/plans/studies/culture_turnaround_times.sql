WITH kinds(bc_type, px, node) AS (VALUES ('b', '87040', 'A18166817'), ('f', '87104', 'A18360666')),
stamped AS (
    SELECT patid, encounterid, bc_type, bill.admit_date, lab_order_date, result_date,
           bill.admit_date + try_cast(regexp_extract(admit_time, clock) AS TIME) AS admit_datetime,
           specimen_date + try_cast(regexp_extract(specimen_time, clock) AS TIME) AS specimen_datetime,
           result_date + try_cast(regexp_extract(result_time, clock) AS TIME) AS result_datetime
    FROM (SELECT *, '^([01][0-9]|2[0-3]):[0-5][0-9]$' AS clock FROM kinds)
    JOIN procedure_event bill USING (px)
    JOIN encounter USING (patid, encounterid)
    JOIN lab_result USING (patid, encounterid)
    JOIN ref_lookup ON list_name = 'lab_path' AND code = 'LOINC:' || lab_loinc AND contains(label, node)
)
SELECT DISTINCT patid, encounterid, bc_type, admit_datetime, lab_order_date,
       if(lab_order_date < admit_date, 0, lab_order_date - admit_date)::INT AS hospital_day,
       specimen_datetime, result_date, result_datetime,
       if(result_date < lab_order_date, 0, result_date - lab_order_date)::INT AS tat_order_rslt_day,
       (floor(epoch(specimen_datetime) / 3600) - floor(epoch(admit_datetime) / 3600))::BIGINT AS tat_admit_spec_hr,
       (floor(epoch(result_datetime) / 3600) - floor(epoch(specimen_datetime) / 3600))::BIGINT AS tat_spec_rslt_hr
FROM stamped
WHERE specimen_datetime IS NOT NULL
