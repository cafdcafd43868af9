SELECT *, n / (5 * sum(n) OVER (PARTITION BY measure)) AS density
FROM (SELECT measure, 5 * floor(value / 5)::BIGINT AS bin_low, count(*) AS n FROM ${vital_readings} GROUP BY ALL)
