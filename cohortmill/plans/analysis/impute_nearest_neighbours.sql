-- By brute force: every kind of receiver is measured against every donor.
WITH patients AS (
    SELECT patid, bmi, {'age': age_at_dx_date1, 'sex': sex, 'race': race, 'ethnicity': ethnicity} AS kind,
           greatest(max(age_at_dx_date1) OVER () - min(age_at_dx_date1) OVER (), 1) AS span,
           bmi + age_at_dx_date1 IS NOT NULL AND sex || race || ethnicity IS NOT NULL AS is_donor
    FROM analytic_set
), nearest AS (
    SELECT r.kind, d.bmi,
           ifnull(abs(r.kind.age - d.kind.age), 0) + span * (
               if(r.kind.sex <> d.kind.sex, 1, 0)
               + if(r.kind.race <> d.kind.race, 1, 0)
               + if(r.kind.ethnicity <> d.kind.ethnicity, 1, 0)
           ) AS distance
    FROM (SELECT DISTINCT kind FROM patients WHERE bmi IS NULL) r JOIN patients d ON d.is_donor
    QUALIFY row_number() OVER (PARTITION BY r.kind ORDER BY distance, d.patid) <= 5
)
SELECT patid, avg(nearest.bmi) AS bmi_imputed, count(nearest.bmi)::INT AS n_donors,
       max(distance)::BIGINT AS max_distance
FROM patients LEFT JOIN nearest USING (kind)
WHERE patients.bmi IS NULL
GROUP BY patid
