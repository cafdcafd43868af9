SELECT curve, sum(n_event + n_censor)::BIGINT AS n, sum(n_event)::BIGINT AS events,
       min(time) FILTER (survival <= 0.500000001) AS median_days,
       min(time) FILTER (ci_low <= 0.500000001) AS ci_low_days,
       min(time) FILTER (ci_high <= 0.500000001) AS ci_high_days
FROM ${kaplan_meier_curves}
GROUP BY curve
