WITH readings AS ${vital_readings}, signs(sign, place) AS (
    VALUES ('ht', 1), ('wt', 2), ('original_bmi', 3), ('systolic', 4), ('diastolic', 5)
), ranked AS (
    SELECT a.measure AS var_x, b.measure AS var_y, a.value AS x, b.value AS y,
           rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS rank_x,
           rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS rank_y
    FROM readings a JOIN readings b USING (vitalid)
    WINDOW pair AS (PARTITION BY a.measure, b.measure)
), correlated AS (
    SELECT var_x, var_y, count(*) AS used,
           nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(rank_x, rank_y), 'NaN') AS spearman,
           if(used > 3, tanh(1.959964 / sqrt(used - 3)), NULL) AS margin
    FROM ranked
    GROUP BY var_x, var_y
)
SELECT a.sign AS var_x, b.sign AS var_y, ifnull(used, 0) AS n, pearson,
       (pearson - margin) / (1 - pearson * margin) AS ci_low,
       (pearson + margin) / (1 + pearson * margin) AS ci_high,
       spearman
FROM signs a JOIN signs b ON a.place < b.place LEFT JOIN correlated ON var_x = a.sign AND var_y = b.sign
