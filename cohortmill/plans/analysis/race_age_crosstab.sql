WITH patients AS (SELECT ifnull(race, 'UN') AS race, agegrp FROM ${patients_by_age_group} WHERE agegrp IS NOT NULL),
cells AS (
    SELECT race, agegrp, count(patients.race) AS n
    FROM (SELECT race, unnest((SELECT list(DISTINCT agegrp) FROM patients)) AS agegrp FROM patients GROUP BY race)
    LEFT JOIN patients USING (race, agegrp)
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER () AS share,
       n / sum(n) OVER (PARTITION BY race) AS row_share,
       n / sum(n) OVER (PARTITION BY agegrp) AS col_share
FROM cells
