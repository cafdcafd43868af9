SELECT *, (value - avg(value) OVER sign) / nullif(stddev_samp(value) OVER sign, 0) AS z
FROM ${vital_readings}
WINDOW sign AS (PARTITION BY measure)
QUALIFY abs(z) >= 3
