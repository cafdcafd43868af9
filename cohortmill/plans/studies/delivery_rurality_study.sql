WITH eligible AS (
    FROM ${delivery_episodes} ANTI JOIN ${delivery_exclusion_reasons} USING (patid, encounterid)
), homes AS (
    SELECT DISTINCT ON (patid, deliv_order) patid, deliv_order, addressid
    FROM eligible JOIN geocoded_address USING (patid)
    WHERE starts_with(fips_tract_id_2020, '29')
    ORDER BY patid, deliv_order, abs(address_period_start - admit_date) NULLS LAST, addressid
), sizes AS (
    SELECT DISTINCT ON (patid, deliv_order)
           patid, deliv_order, round(coalesce(original_bmi, wt / nullif(h * h, 0) * 703)) AS bmi
    FROM eligible JOIN (SELECT *, median(ht) OVER (PARTITION BY patid) AS h FROM vital) USING (patid)
    WHERE measure_date <= admit_date - 270
    ORDER BY patid, deliv_order, measure_date DESC, vitalid
)
SELECT patid, deliv_order, deliv_method, age_at_deliv, race, hispanic, bmi,
       adi_staterank, adi_staterank_grp, rural_ruca, rural_hrsa
FROM eligible
JOIN homes USING (patid, deliv_order)
JOIN sizes USING (patid, deliv_order)
JOIN ${address_area_indices} USING (patid, addressid)
WHERE bmi IS NOT NULL
