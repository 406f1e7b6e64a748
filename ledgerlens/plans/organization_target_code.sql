-- Organisation type and its smoothed default rate, fitted on labelled applicants only.
WITH codes AS (
  SELECT ORGANIZATION_TYPE, count(*) AS n, avg(TARGET::DOUBLE) AS m
  FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE
),
s AS (
  SELECT SK_ID_CURR, ORGANIZATION_TYPE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, ORGANIZATION_TYPE FROM application_test
)
SELECT s.SK_ID_CURR, s.ORGANIZATION_TYPE,
       coalesce((1 / (1 + exp(-(c.n - 1) / 1.0))) * c.m + (1 - 1 / (1 + exp(-(c.n - 1) / 1.0))) * (SELECT avg(TARGET::DOUBLE) FROM application_train),
                (SELECT avg(TARGET::DOUBLE) FROM application_train)) AS ORGANIZATION_TYPE_enc1
FROM s LEFT JOIN codes c ON s.ORGANIZATION_TYPE = c.ORGANIZATION_TYPE
