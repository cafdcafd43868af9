WITH flags AS (
    SELECT 'analytic_set' AS table_name, COLUMNS(*) IS NULL, list_count([*COLUMNS(*)]) < len([*COLUMNS(*)]) AS "*"
    FROM (SELECT COLUMNS(*)::TEXT FROM analytic_set)
    UNION ALL BY NAME
    SELECT 'vital' AS table_name, COLUMNS(*) IS NULL, list_count([*COLUMNS(*)]) < len([*COLUMNS(*)]) AS "*"
    FROM (SELECT COLUMNS(*)::TEXT FROM vital)
    UNION ALL BY NAME
    SELECT 'lab_result' AS table_name, COLUMNS(*) IS NULL, list_count([*COLUMNS(*)]) < len([*COLUMNS(*)]) AS "*"
    FROM (SELECT COLUMNS(*)::TEXT FROM lab_result)
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       n_missing / n_rows AS missing_rate
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE missing)
GROUP BY table_name, column_name
