WITH office AS (
    SELECT DISTINCT patid, encounterid, true AS in_office FROM procedure_event WHERE px SIMILAR TO '9920[1-5]|9921[2-5]'
), known AS (
    SELECT DISTINCT patid, true AS diagnosed FROM diagnosis WHERE regexp_matches(dx, '^(I1[0-356]|40[1-5])')
)
SELECT patid,
       max(if(in_office AND systolic >= 160, 1, 0)) AS rule_a,
       max(if(in_office AND diagnosed, 1, 0)) AS rule_b,
       (count(DISTINCT encounterid) >= 2)::INT AS rule_c
FROM vital LEFT JOIN office USING (patid, encounterid) LEFT JOIN known USING (patid)
WHERE systolic >= 140
GROUP BY patid
HAVING rule_a + rule_b + rule_c > 0
