SELECT CASE WHEN bmi >= 30 THEN 'obese' WHEN bmi >= 25 THEN 'overweight' WHEN bmi >= 18.5 THEN 'normal'
            ELSE 'underweight' END AS bmi_category,
       count(DISTINCT patid) AS pat_cnt, count(*) AS reading_cnt
FROM (SELECT patid, coalesce(original_bmi, round(wt / (ht * ht) * 703)) AS bmi FROM vital WHERE ht > 0)
WHERE bmi IS NOT NULL
GROUP BY ALL
