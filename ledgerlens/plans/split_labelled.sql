-- The stacked applicants tagged as train or scoring rows, with the label moved out.
WITH s AS (
  SELECT * FROM application_train
  UNION ALL BY NAME
  SELECT *, 2::INT AS TARGET FROM application_test
)
SELECT SK_ID_CURR, CASE WHEN TARGET = 2 THEN 'scoring' ELSE 'train' END AS part,
       CASE WHEN TARGET <> 2 THEN TARGET END::INT AS label, * EXCLUDE (SK_ID_CURR, TARGET)
FROM s
