-- One row per vital sign that was measured.
SELECT vitalid, measure, value
FROM vital UNPIVOT (value FOR measure IN (ht, wt, original_bmi, systolic, diastolic))
