WITH cohort AS ${als_patients}, present AS (
    SELECT patid, label, max(score) AS weight
    FROM cohort
    JOIN diagnosis USING (patid)
    JOIN ref_lookup ON list_name = 'comorbidity' AND code = dx AND code_type = dx_type AND label IS NOT NULL
    WHERE coalesce(dx_date, admit_date) <= index_date
    GROUP BY patid, label
)
SELECT patid,
       coalesce(sum(weight), 0)::BIGINT AS cci_tot,
       count(*) FILTER (label = 'mi')::INT AS cci_mi,
       count(*) FILTER (label = 'chf')::INT AS cci_chf,
       count(*) FILTER (label = 'pvd')::INT AS cci_pvd,
       count(*) FILTER (label = 'dementia')::INT AS cci_dementia,
       count(*) FILTER (label = 'cpd')::INT AS cci_cpd,
       count(*) FILTER (label = 'rheumd')::INT AS cci_rheum,
       count(*) FILTER (label = 'pud')::INT AS cci_pud,
       count(*) FILTER (label = 'mld')::INT AS cci_mld,
       count(*) FILTER (label = 'diab')::INT AS cci_diab,
       count(*) FILTER (label = 'diabwc')::INT AS cci_diabwc,
       count(*) FILTER (label = 'hp')::INT AS cci_hp,
       count(*) FILTER (label = 'rend')::INT AS cci_rend,
       count(*) FILTER (label = 'canc')::INT AS cci_canc,
       count(*) FILTER (label = 'msld')::INT AS cci_msld,
       count(*) FILTER (label = 'metacanc')::INT AS cci_metacanc,
       count(*) FILTER (label = 'cevd')::INT AS cci_cevd,
       count(*) FILTER (label = 'aids')::INT AS cci_aids
FROM cohort LEFT JOIN present USING (patid)
GROUP BY patid
