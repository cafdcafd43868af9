WITH ranks AS (
    SELECT code, max(label) AS adi_staterank
    FROM ref_lookup
    WHERE list_name = 'adi' AND label NOT IN ('GQ', 'GQ-PH', 'PH')
    GROUP BY code
), urban AS (
    SELECT code FROM ref_lookup WHERE list_name = 'ruca' GROUP BY code HAVING min(score) = 1
), rural AS (
    SELECT code FROM ref_lookup WHERE list_name = 'county' AND label = 'Fully FORHP Rural'
)
SELECT DISTINCT addressid, patid, adi_staterank,
       CASE WHEN adi_staterank SIMILAR TO '[1-3]' THEN 'low'
            WHEN adi_staterank SIMILAR TO '[4-7]' THEN 'mid'
            WHEN adi_staterank SIMILAR TO '8|9|10' THEN 'high'
            ELSE 'NI' END AS adi_staterank_grp,
       if(fips_tract_id_2020 IN (FROM urban), 0, 1) AS rural_ruca,
       if(fips_tract_id_2020[:5] IN (FROM rural), 1, 0) AS rural_hrsa
FROM geocoded_address JOIN ranks ON code = fips_block_group_id_2020
WHERE starts_with(fips_tract_id_2020, '29')
