WITH patients AS (SELECT *, (sex, agegrp) AS stratum FROM ${patients_by_age_group}), modes AS (
    SELECT DISTINCT ON (stratum) stratum, race AS usual_race
    FROM patients
    WHERE race IS NOT NULL
    GROUP BY stratum, race
    ORDER BY stratum, count(*) DESC, race
)
SELECT patid,
       coalesce(bmi, avg(bmi) OVER (PARTITION BY stratum), avg(bmi) OVER ()) AS bmi_mean_filled,
       coalesce(bmi, median(bmi) OVER (PARTITION BY stratum), median(bmi) OVER ()) AS bmi_median_filled,
       coalesce(race, usual_race, (
           SELECT race FROM patients WHERE race IS NOT NULL GROUP BY race ORDER BY count(*) DESC, race LIMIT 1
       )) AS race_filled
FROM patients LEFT JOIN modes USING (stratum)
