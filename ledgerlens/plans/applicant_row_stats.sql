-- Mean and sample spread of the external scores; employment and age flags.
WITH s AS (
  SELECT SK_ID_CURR, EXT_SOURCE_1 AS e1, EXT_SOURCE_2 AS e2, EXT_SOURCE_3 AS e3,
         CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS de, DAYS_BIRTH AS db
  FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3,
         CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END, DAYS_BIRTH
  FROM application_test
), l AS (
  SELECT s.SK_ID_CURR, v.x FROM s, (SELECT unnest([s.e1, s.e2, s.e3]) AS x) v
)
SELECT s.SK_ID_CURR, st.m AS ext_sources_mean, st.sd AS ext_sources_std,
       CASE WHEN s.de > -2000 THEN 1 ELSE 0 END::INT AS previous_employment,
       CASE WHEN s.db > -14000 THEN 1 ELSE 0 END::INT AS retirement_age
FROM s LEFT JOIN (SELECT SK_ID_CURR, avg(x) AS m, stddev_samp(x) AS sd FROM l GROUP BY SK_ID_CURR) st
  ON s.SK_ID_CURR = st.SK_ID_CURR
