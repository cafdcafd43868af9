SELECT DISTINCT patid, encounterid, admit_date,
       CASE WHEN regexp_matches(dx, '^(O34\.21|O66\.41|654\.2)') THEN 'subse_c'
            WHEN regexp_matches(dx, '^(O32\.1|O32\.2|652)') THEN 'breech'
            WHEN regexp_matches(dx, '^(651|(Z37|V27)\.[1-79])') THEN 'multi_gestation_stillbirth'
       END AS excld_reason
FROM diagnosis
WHERE excld_reason IS NOT NULL
