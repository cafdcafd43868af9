WITH readings AS ${biomarker_long}, latest AS (
    SELECT DISTINCT ON (patid, bmk_type) *, min(age_at_bmk) OVER (PARTITION BY patid) AS index_age
    FROM readings
    WHERE age_at_bmk BETWEEN 40 AND 60
    ORDER BY patid, bmk_type, bmk_date DESC, result_num DESC
), cohort AS (
    SELECT patid, index_age, year(birth_date) AS born,
           map(list(bmk_type), list(result_num)) AS value_of,
           map(list(bmk_type), list(elevated_ind)) AS flag_of
    FROM latest JOIN demographic USING (patid)
    GROUP BY patid, index_age, born
    HAVING count(*) >= 3 AND sum(elevated_ind) >= 2
), treated AS (
    SELECT patid, list(DISTINCT label) AS classes
    FROM cohort JOIN prescribing USING (patid) JOIN ref_lookup ON list_name = 'drug_class' AND code = rxnorm_cui
    WHERE label IN ('AHD', 'ADD', 'LLD') AND year(coalesce(rx_start_date, rx_order_date)) - born >= index_age
    GROUP BY patid
), warnings AS (
    SELECT patid, min(age) AS first_warning
    FROM (
        SELECT patid, age_at_bmk AS age FROM readings WHERE elevated_ind = 1
        UNION ALL
        SELECT patid, onset_age FROM ${high_risk_disease_onset}
    )
    GROUP BY patid
)
SELECT patid, index_age,
       value_of['BMI'] AS bmi, value_of['SBP'] AS sbp, value_of['A1C'] AS a1c, value_of['LDL'] AS ldl,
       ifnull(flag_of['BMI'], 0) AS bmi_high, ifnull(flag_of['SBP'], 0) AS sbp_high,
       ifnull(flag_of['A1C'], 0) AS a1c_high, ifnull(flag_of['LDL'], 0) AS ldl_high,
       if('AHD' IN classes, 1, 0) AS ahd_ind,
       if('ADD' IN classes, 1, 0) AS add_ind,
       if('LLD' IN classes, 1, 0) AS lld_ind,
       ['None', 'Single', 'Multi', 'Multi'][ifnull(len(classes), 0) + 1] AS med_cnt_grp,
       if(year(died) - born <= 75, 1, 0) AS premat_dth,
       if(first_warning < index_age, 1, 0) AS excluded
FROM cohort
LEFT JOIN treated USING (patid)
LEFT JOIN warnings USING (patid)
LEFT JOIN (SELECT patid, min(death_date) AS died FROM death GROUP BY patid) USING (patid)
