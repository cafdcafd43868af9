WITH exposed AS (
    SELECT patid, max(rx_start_date) - min(rx_start_date) AS days
    FROM prescribing
    WHERE rxnorm_cui IN (
        SELECT code FROM ref_lookup WHERE list_name = 'drug_name' AND code_type = 'RXNORM' AND label ILIKE '%riluzol%'
    )
    GROUP BY patid
), dead AS (
    SELECT patid, min(death_date) AS died FROM death GROUP BY patid HAVING min(death_date) = max(death_date)
), seen AS (
    SELECT patid, max(admit_date) FILTER (admit_date <= DATE '2025-08-01') AS last_seen FROM encounter GROUP BY patid
)
SELECT p.patid, dx_cnt, index_date AS dx_date1, sex, race, hispanic AS ethnicity,
       (year(index_date) - year(birth_date))::INT AS age_at_dx_date1,
       (exposed.patid IS NOT NULL)::INT AS riluzole_ind,
       coalesce(days, 0)::INT AS riluzole_dur,
       (died IS NOT NULL)::INT AS outcome_status,
       coalesce(died, last_seen) AS outcome_date,
       if(died - index_date <= 365, 1, 0) AS mort_1yr,
       if(died - index_date <= 1095, 1, 0) AS mort_3yr
FROM ${als_patients} p
LEFT JOIN exposed USING (patid)
LEFT JOIN dead USING (patid)
LEFT JOIN seen USING (patid)
