WITH numbers AS (
    SELECT variable, x,
           x - avg(x) OVER (PARTITION BY variable) AS deviation,
           count(x) OVER (PARTITION BY variable, x) AS frequency
    FROM (SELECT COLUMNS(['age_at_dx_date1', 'riluzole_dur', 'ht', 'wt', 'bmi', 'cci_tot'])::DOUBLE FROM analytic_set)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
)
SELECT variable, count(x) AS n, count(*) - count(x) AS n_missing,
       avg(x) AS mean, var_samp(x) AS variance, stddev_samp(x) AS sd, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
       q3 - q1 AS iqr,
       first(x ORDER BY frequency DESC, x) AS mode,
       if(minimum < maximum, avg(deviation ** 3) / var_pop(x) ** 1.5, NULL) AS skewness,
       if(minimum < maximum, avg(deviation ** 4) / var_pop(x) ** 2, NULL) AS kurtosis
FROM numbers
GROUP BY variable
