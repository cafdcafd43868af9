WITH housed AS (
    SELECT DISTINCT ON (patid) *
    FROM ${incident_diabetes_cohort} JOIN geocoded_address USING (patid)
    WHERE starts_with(fips_tract_id_2020, '29')
    ORDER BY patid, abs(address_period_start - index_date) NULLS LAST, addressid
)
SELECT patid, age_at_t2dm, sex, race, hispanic, result_num AS hba1c,
       adi_staterank, adi_staterank_grp, rural_ruca, rural_hrsa
FROM housed
JOIN ${address_area_indices} USING (patid, addressid)
JOIN ${diabetes_labs_near_index} USING (patid)
WHERE test = 'hba1c' AND closeness = 1
