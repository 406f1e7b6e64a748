-- Mean first external score of each applicant's peers (same education, occupation, city flag).
WITH s AS (
  SELECT SK_ID_CURR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY, EXT_SOURCE_1
  FROM application_train
  WHERE CODE_GENDER IS DISTINCT FROM 'XNA' AND NAME_INCOME_TYPE IS DISTINCT FROM 'Maternity leave'
    AND NAME_FAMILY_STATUS IS DISTINCT FROM 'Unknown'
  UNION ALL
  SELECT SK_ID_CURR, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY, EXT_SOURCE_1
  FROM application_test
), g AS (
  SELECT NAME_EDUCATION_TYPE, OCCUPATION_TYPE, REG_CITY_NOT_WORK_CITY, avg(EXT_SOURCE_1) AS m
  FROM s GROUP BY ALL
)
SELECT s.SK_ID_CURR, g.m AS ANNUITY_GROUPED
FROM s LEFT JOIN g
  ON s.NAME_EDUCATION_TYPE = g.NAME_EDUCATION_TYPE AND s.OCCUPATION_TYPE = g.OCCUPATION_TYPE
 AND s.REG_CITY_NOT_WORK_CITY = g.REG_CITY_NOT_WORK_CITY
