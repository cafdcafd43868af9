SELECT patid, min(admit_date) AS first_contact, max(admit_date) AS censor_date, count(*) AS n_visits,
       CASE WHEN year(min(load_date)) > 2024 THEN 'inserted' WHEN year(max(load_date)) > 2024 THEN 'updated'
            ELSE 'unchanged' END AS change
FROM encounter
WHERE admit_date <= DATE '2025-08-01'
GROUP BY patid
