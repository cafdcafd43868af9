-- The analytic file with its age groups.
SELECT *,
       CASE WHEN age_at_dx_date1 < 65 THEN 'AgeGrp1' WHEN age_at_dx_date1 >= 80 THEN 'AgeGrp5'
            ELSE 'AgeGrp' || (age_at_dx_date1 - 55) // 5 END AS agegrp
FROM analytic_set
