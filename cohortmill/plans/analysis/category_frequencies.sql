WITH levels AS (
    FROM (
        SELECT sex, race, ethnicity, agegrp, COLUMNS(['mort_1yr', 'nutr_supp', 'resp_supp', 'riluzole_ind'])::TEXT
        FROM ${patients_by_age_group}
    ) UNPIVOT (level FOR variable IN (COLUMNS(*)))
)
SELECT *, n / sum(n) OVER (PARTITION BY variable) AS share,
       (level = first(level) OVER (PARTITION BY variable ORDER BY n DESC, level))::INT AS is_mode
FROM (SELECT variable, level, count(*) AS n FROM levels GROUP BY ALL)
