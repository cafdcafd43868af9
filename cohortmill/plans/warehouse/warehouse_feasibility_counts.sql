SELECT 'patients' AS measure, count(*) AS n FROM demographic
UNION ALL SELECT 'encounters', count(*) FROM encounter
UNION ALL SELECT 'asian_female', count(*) FROM demographic WHERE sex = 'F' AND race = '02'
UNION ALL SELECT 'asian_or_black', count(*) FROM demographic WHERE race IN ('02', '03')
UNION ALL SELECT 'over_65_by_year', count(*) FROM demographic WHERE 2025 - year(birth_date) > 65
UNION ALL SELECT 'over_65_by_days', count(*) FROM demographic WHERE (DATE '2025-08-01' - birth_date) / 365.25 > 65
UNION ALL SELECT 'als', count(DISTINCT patid) FROM diagnosis WHERE dx IN ('335.20', 'G12.21')
UNION ALL SELECT 'motor_neuron', count(DISTINCT patid) FROM diagnosis WHERE dx[:5] IN ('335.2', 'G12.2')
UNION ALL SELECT 'hypertension', count(DISTINCT patid) FROM diagnosis WHERE regexp_matches(dx, '^(I1[0-356]|40[1-5])')
