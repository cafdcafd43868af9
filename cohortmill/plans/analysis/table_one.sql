WITH patients AS (
    SELECT *, stratum IN ('all', riluzole_ind::TEXT) AS inside
    FROM (SELECT *, unnest(['all', '0', '1']) AS stratum FROM analytic_set)
), numbers AS (
    FROM (SELECT stratum, inside, COLUMNS(['age_at_dx_date1', 'riluzole_dur', 'ht', 'wt', 'bmi'])::DOUBLE FROM patients)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (stratum, inside))))
), categories AS (
    FROM (
        SELECT stratum, inside, COLUMNS(['sex', 'race', 'ethnicity', 'mort_1yr', 'nutr_supp', 'resp_supp'])::TEXT
        FROM patients
    ) UNPIVOT (level FOR variable IN (COLUMNS(* EXCLUDE (stratum, inside))))
)
SELECT stratum, variable, '' AS level, count(x) FILTER (inside) AS n, NULL::DOUBLE AS pct,
       avg(x) FILTER (inside) AS mean, stddev_samp(x) FILTER (inside) AS sd
FROM numbers
GROUP BY stratum, variable
UNION ALL
SELECT *, 100.0 * n / nullif(sum(n) OVER (PARTITION BY stratum, variable), 0), NULL, NULL
FROM (SELECT stratum, variable, level, count(*) FILTER (inside) AS n FROM categories GROUP BY ALL)
