WITH rules(step, rule) AS (
    VALUES (1, 'all'), (2, 'acute'), (3, 'period'), (4, 'adult'), (5, 'source'), (6, 'cultured')
), judged AS (
    SELECT patid, encounterid, [
               true,
               enc_type IN ('ED', 'EI', 'IP'),
               admit_date BETWEEN DATE '2021-06-30' AND DATE '2025-06-30',
               year(admit_date) - year(birth_date) >= 18,
               admitting_source NOT IN ('IP', 'NH', 'RH', 'SN', 'IH'),
               billed
           ] AS passes
    FROM encounter
    LEFT JOIN demographic USING (patid)
    LEFT JOIN (
        SELECT DISTINCT patid, encounterid, true AS billed FROM procedure_event WHERE px IN ('87040', '87104')
    ) USING (patid, encounterid)
), counted AS (
    SELECT step, rule, count(encounterid) AS visits, count(DISTINCT patid) AS patients
    FROM rules LEFT JOIN judged ON len(list_filter(passes[1:step], lambda passed: passed)) = step
    GROUP BY ALL
)
SELECT *, coalesce(lag(visits) OVER (ORDER BY step) - visits, 0) AS visits_lost FROM counted
