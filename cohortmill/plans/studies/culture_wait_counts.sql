SELECT bc_type, tat_order_rslt_day,
       count(DISTINCT patid) AS n_patients, count(DISTINCT encounterid) AS n_visits, count(*) AS n_cultures
FROM ${culture_turnaround_times}
GROUP BY ALL
