WITH stays AS (SELECT * FROM diagnosis WHERE enc_type IN ('EI', 'IP')), coded AS (
    SELECT patid, encounterid, admit_date,
           bool_or(regexp_matches(dx, '^(O82|669\.7)')) OVER (PARTITION BY patid) AS caesarean
    FROM stays
    SEMI JOIN (FROM stays WHERE regexp_matches(dx, '^(Z37|V27)\.0')) USING (patid, encounterid, dx_type)
    WHERE admit_date >= DATE '2014-01-01'
      AND regexp_matches(dx, '^((O80|O6[0-9]|O7[0-7]|650|66[0-5])(\.|$)|O82|669\.7)')
), starts AS (
    SELECT patid, admit_date, caesarean, min(encounterid) AS encounterid,
           rank() OVER (PARTITION BY patid ORDER BY admit_date)::INT AS deliv_order
    FROM coded c
    WHERE NOT EXISTS (FROM coded e WHERE e.patid = c.patid AND c.admit_date - e.admit_date BETWEEN 1 AND 211)
    GROUP BY patid, admit_date, caesarean
)
SELECT patid, deliv_order, encounterid, admit_date, if(caesarean, 'c', 'v') AS deliv_method,
       (year(admit_date) - year(birth_date))::INT AS age_at_deliv, race, hispanic
FROM starts JOIN demographic USING (patid)
WHERE sex = 'F' AND age_at_deliv BETWEEN 10 AND 60
