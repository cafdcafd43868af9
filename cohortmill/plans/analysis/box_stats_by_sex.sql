WITH numbers AS (
    FROM (SELECT ifnull(sex, 'UN') AS sex, age_at_dx_date1::DOUBLE AS age_at_dx_date1, bmi FROM analytic_set)
    UNPIVOT (x FOR variable IN (age_at_dx_date1, bmi))
), boxes AS (
    SELECT variable, sex, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM numbers
    GROUP BY variable, sex
)
SELECT variable, sex, count(*) AS n, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
FROM numbers JOIN boxes USING (variable, sex)
GROUP BY ALL
