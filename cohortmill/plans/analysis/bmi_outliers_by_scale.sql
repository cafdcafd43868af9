WITH numbers AS (
    FROM (SELECT bmi, bmi_log, bmi_sqrt, bmi_cubert FROM analytic_set JOIN ${bmi_transform_scale} USING (patid))
    UNPIVOT (x FOR scale IN (COLUMNS(*)))
), boxes AS (
    SELECT scale, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM numbers
    GROUP BY scale
)
SELECT scale, count(*) AS n, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
FROM numbers JOIN boxes USING (scale)
GROUP BY ALL
