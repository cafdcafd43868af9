SELECT 'first' AS "end", row_number() OVER (ORDER BY admit_date, encounterid)::INT AS place, *
FROM encounter
QUALIFY place <= 6
UNION ALL
SELECT 'last', row_number() OVER (ORDER BY admit_date DESC, encounterid DESC)::INT AS place, *
FROM encounter
QUALIFY place <= 6
