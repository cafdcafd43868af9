SELECT patid,
       min(coded_on) AS onset_date,
       (year(min(coded_on)) - year(min(birth_date)))::INT AS onset_age,
       count(DISTINCT dx) AS n_codes
FROM (SELECT patid, dx, coalesce(dx_date, admit_date) AS coded_on FROM diagnosis)
JOIN demographic USING (patid)
WHERE coded_on IS NOT NULL AND regexp_matches(
    dx,
    '^(C[0-9]|D0|D3[7-9]|D4[0-8]|1[4-9]|20|23|I50|428|N18|Z99\.2|585\.6|K72\.1|K72\.9|571\.2|571\.5'
    || '|J44|J96\.1|496|518\.83|I21|I25|410|414|I63|I69|434|438|G12\.2|335\.2|G10|333\.4|G20|332|G30|331\.0)'
)
GROUP BY patid
