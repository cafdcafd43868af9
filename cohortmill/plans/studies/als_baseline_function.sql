WITH cohort AS ${als_patients}, latest AS (
    SELECT DISTINCT ON (patid, raw_obsclin_name)
           patid, raw_obsclin_name AS entry, trim(replace(obsclin_result_text, '###', ''), ' ') AS rating
    FROM cohort JOIN obs_clin USING (patid)
    WHERE obsclin_date >= index_date - 60
    ORDER BY patid, raw_obsclin_name, obsclin_date DESC, obsclinid
), rated AS (
    SELECT patid,
           coalesce(max(rating) FILTER (entry = 'LUE Grip Strength'), 'Fair') AS lgs,
           coalesce(max(rating) FILTER (entry = 'RUE Grip Strength'), 'Fair') AS rgs,
           coalesce(max(rating) FILTER (entry = 'Characteristics of Speech'), 'Normal') AS speech
    FROM cohort LEFT JOIN latest USING (patid)
    GROUP BY patid
)
SELECT *,
       (lgs NOT IN ('Fair', 'Strong'))::INT AS lgs_weak,
       (rgs NOT IN ('Fair', 'Strong'))::INT AS rgs_weak,
       (speech <> 'Normal')::INT AS speech_abn
FROM rated
