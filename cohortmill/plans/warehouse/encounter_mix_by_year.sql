SELECT *, enc_cnt / sum(enc_cnt) OVER (PARTITION BY admit_year) AS share
FROM (
    SELECT year(admit_date)::INT AS admit_year, ifnull(enc_type, 'NI') AS enc_type,
           count(*) AS enc_cnt, count(DISTINCT patid) AS pat_cnt
    FROM encounter
    GROUP BY 1, 2
)
