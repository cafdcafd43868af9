SELECT DISTINCT patid, encounterid,
       rx_order_date, (rx_order_date - index_date)::INT AS days_order_since_als1dx,
       rx_start_date, (rx_start_date - index_date)::INT AS days_start_since_als1dx,
       rx_end_date, rx_dose_ordered, rx_dose_ordered_unit, rx_dose_form, rx_refills, rx_days_supply, rx_frequency
FROM prescribing JOIN ${als_patients} USING (patid)
WHERE raw_rx_med_name ILIKE '%riluz%'
   OR rxnorm_cui IN (SELECT code FROM ref_lookup WHERE list_name = 'drug_name' AND label ILIKE '%riluz%')
