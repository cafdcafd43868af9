SELECT patid, label AS drug_class, count(DISTINCT prescribingid) AS n_orders,
       min(rx_start_date) AS first_start, max(rx_start_date) AS last_start,
       ifnull(last_start - first_start, 0)::INT AS duration_days
FROM prescribing JOIN ref_lookup ON list_name = 'drug_class' AND code = rxnorm_cui AND label IS NOT NULL
GROUP BY patid, label
