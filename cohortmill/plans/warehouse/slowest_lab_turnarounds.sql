SELECT row_number() OVER (ORDER BY tat_spec_rslt_hr DESC, lab_result_cm_id)::INT AS place, *
FROM (
    SELECT DISTINCT lab_result_cm_id, patid, lab_loinc,
           24 * (result_date - specimen_date) + try_cast(result_time[:2] AS INT) - try_cast(specimen_time[:2] AS INT)
               AS tat_spec_rslt_hr
    FROM lab_result
    WHERE COLUMNS('_time$') SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]' AND tat_spec_rslt_hr IS NOT NULL
)
QUALIFY place <= 50
