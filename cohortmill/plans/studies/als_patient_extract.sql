WITH ends AS (SELECT patid, max(coalesce(discharge_date, admit_date)) AS last_end FROM encounter GROUP BY patid)
SELECT patid, index_date AS first_als_date, birth_date,
       round((index_date - birth_date) / 365.25)::INT AS age_at_als1dx,
       sex, race, hispanic, death_date,
       (death_date - index_date)::INT AS days_als1dx_to_death,
       (last_end - index_date)::INT AS days_als1dx_to_censor
FROM ${als_patients}
LEFT JOIN (SELECT DISTINCT * FROM death) USING (patid)
LEFT JOIN ends USING (patid)
