-- Known patients with ALS codes on at least two dates.
SELECT *
FROM demographic
JOIN (
    SELECT patid, count(DISTINCT dx_date) AS dx_cnt, min(dx_date) AS index_date
    FROM diagnosis
    WHERE dx IN ('335.20', 'G12.21')
    GROUP BY patid
    HAVING dx_cnt >= 2
) USING (patid)
