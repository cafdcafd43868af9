SELECT pattern, len(replace(pattern, '0', ''))::INT AS n_missing, n, n / sum(n) OVER () AS share
FROM (
    SELECT concat(*COLUMNS(*)) AS pattern, count(*) AS n
    FROM (
        SELECT (COLUMNS(*) IS NULL)::INT
        FROM (SELECT ht, wt, bmi, sex, race, ethnicity, outcome_status, riluzole_ind FROM analytic_set)
    )
    GROUP BY pattern
)
