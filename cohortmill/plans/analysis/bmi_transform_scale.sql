SELECT patid,
       if(bmi > 0, ln(bmi), NULL) AS bmi_log,
       if(bmi >= 0, sqrt(bmi), NULL) AS bmi_sqrt,
       if(bmi >= 0, cbrt(bmi), NULL) AS bmi_cubert,
       (bmi - avg(bmi) OVER ()) / nullif(stddev_samp(bmi) OVER (), 0) AS norm_m_sd,
       (bmi - min(bmi) OVER ()) / nullif(max(bmi) OVER () - min(bmi) OVER (), 0) AS norm_min_max,
       ['under', 'normal', 'over', 'obese'][1 + (bmi >= 18.5)::INT + (bmi >= 25)::INT + (bmi >= 30)::INT] AS bmi_class
FROM analytic_set
