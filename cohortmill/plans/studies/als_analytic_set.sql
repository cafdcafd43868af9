SELECT study.* EXCLUDE (dx_cnt, mort_3yr), lgs, rgs, speech, scores.* EXCLUDE patid REPLACE (cci_tot::INT AS cci_tot)
FROM ${als_augmented_study} study
JOIN ${als_baseline_function} USING (patid)
JOIN ${als_comorbidity_index} scores USING (patid)
