WITH curves AS ${kaplan_meier_curves}, horizons AS (
    SELECT curve, year::INT AS year, year * 365.25 AS horizon,
           sum(n_event + n_censor) FILTER (time >= year * 365.25)::BIGINT AS at_risk,
           sum(if(ceil(time / 365.25) = year, n_event, 0))::BIGINT AS deaths
    FROM (SELECT *, unnest(range(1, 6)) AS year FROM curves)
    GROUP BY curve, year
    HAVING at_risk > 0
)
SELECT h.curve, year, at_risk AS n_risk, deaths AS n_event, if(time IS NULL, 1, survival) AS survival,
       if(time IS NULL, 1, ci_low) AS ci_low, if(time IS NULL, 1, ci_high) AS ci_high
FROM horizons h ASOF LEFT JOIN curves c ON h.curve = c.curve AND horizon >= time
