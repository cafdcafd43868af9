SELECT *, ['undated', 'resolved', 'conflict'][least(n_dates, 2) + 1] AS status,
       if(n_dates = 1, first_date, NULL) AS death_date
FROM (
    SELECT patid, count(*) AS n_reports, count(DISTINCT death_date) AS n_dates,
           min(death_date) AS first_date, max(death_date) AS last_date
    FROM death
    GROUP BY patid
)
