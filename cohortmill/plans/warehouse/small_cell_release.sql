WITH cells AS (
    SELECT dx[:3] AS category, ifnull(nullif(race, 'UN'), 'NI') AS race_group, count(DISTINCT patid) AS n
    FROM diagnosis JOIN demographic USING (patid)
    GROUP BY ALL
), judged AS (
    SELECT *, 100.0 * n / sum(n) OVER whole AS true_pct,
           n <= 10 OR (
               sum(if(n <= 10, n, 0)) OVER whole BETWEEN 1 AND 10
               AND row_number() OVER (PARTITION BY category, n <= 10 ORDER BY n, race_group) = 1
           ) AS hidden
    FROM cells
    WINDOW whole AS (PARTITION BY category)
)
SELECT category, race_group, if(hidden, NULL, n) AS n_patients, if(hidden, NULL, true_pct) AS pct,
       hidden::INT AS suppressed
FROM judged
