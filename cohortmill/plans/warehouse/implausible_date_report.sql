SELECT encounterid, problem, patid, admit_date
FROM (
    SELECT *, unnest([
        if(admit_date > load_date, 'future_admit', NULL),
        if(discharge_date < admit_date, 'discharge_before_admit', NULL),
        if(admit_date < birth_date, 'before_birth', NULL),
        if(admit_date > died, 'after_death', NULL)
    ]) AS problem
    FROM encounter
    LEFT JOIN demographic USING (patid)
    LEFT JOIN (SELECT patid, max(death_date) AS died FROM death GROUP BY patid) USING (patid)
)
WHERE problem IS NOT NULL
