WITH flanked AS (
    SELECT *,
           lag(known IGNORE NULLS) OVER series AS a,
           lead(known IGNORE NULLS) OVER series AS b
    FROM (SELECT *, if(wt IS NULL, NULL, {'day': measure_date, 'wt': wt}) AS known FROM vital)
    WHERE measure_date IS NOT NULL
    WINDOW series AS (PARTITION BY patid ORDER BY measure_date, vitalid)
)
SELECT vitalid, patid, measure_date,
       coalesce(wt, a.wt) AS wt_locf,
       coalesce(wt, if(
           a.day = b.day, (a.wt + b.wt) / 2, a.wt + (b.wt - a.wt) * ((measure_date - a.day) / (b.day - a.day))
       )) AS wt_linear
FROM flanked
