WITH days AS (
    SELECT curve, time,
           count(*) FILTER (outcome_status = 1) AS n_event,
           count(*) FILTER (outcome_status = 0) AS n_censor,
           sum(count(*)) OVER (PARTITION BY curve ORDER BY time DESC)::BIGINT AS n_risk
    FROM (
        SELECT (outcome_date - dx_date1)::INT AS time, outcome_status,
               unnest(['all', 'riluzole_' || riluzole_ind, if(sex = 'F', 'sex_f_1', 'sex_f_0')]) AS curve
        FROM analytic_set
    )
    WHERE time > 0
    GROUP BY curve, time
), estimates AS (
    SELECT *, product(1 - n_event / n_risk) OVER so_far AS survival,
           1.959964 * sqrt(sum(n_event / nullif(n_risk * (n_risk - n_event), 0)) OVER so_far) AS margin
    FROM days
    WINDOW so_far AS (PARTITION BY curve ORDER BY time)
)
SELECT curve, time, n_risk, n_event, n_censor, survival,
       if(survival > 0, survival * exp(-margin), NULL) AS ci_low,
       if(survival > 0, least(survival * exp(margin), 1), NULL) AS ci_high
FROM estimates
