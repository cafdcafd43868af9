WITH coded AS (
    SELECT *, coalesce(dx_date, admit_date) AS index_date FROM diagnosis WHERE dx[:3] IN ('250', 'E11')
), firsts AS (
    SELECT DISTINCT ON (patid) * FROM coded ORDER BY patid, index_date NULLS LAST, diagnosisid
)
SELECT patid, index_date, encounterid, enc_type, dx, dx_cnt,
       (year(index_date) - year(birth_date))::INT AS age_at_t2dm, sex, race, hispanic
FROM firsts
JOIN demographic USING (patid)
JOIN (SELECT patid, count(DISTINCT index_date) AS dx_cnt FROM coded GROUP BY patid) USING (patid)
ANTI JOIN (FROM diagnosis WHERE regexp_matches(dx, '^(E10|O24\.4|648\.0|250\..*1$)')) USING (patid)
WHERE dx[:5] IN ('250.0', 'E11.9') AND index_date >= DATE '2010-01-01'
