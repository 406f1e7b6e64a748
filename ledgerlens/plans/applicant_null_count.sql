-- Missing cells per applicant after the unknown-category filter; employment placeholder counts as missing.
WITH s AS (
  SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED)
  FROM (
    SELECT * FROM application_train
    WHERE CODE_GENDER IS DISTINCT FROM 'XNA' AND NAME_INCOME_TYPE IS DISTINCT FROM 'Maternity leave'
      AND NAME_FAMILY_STATUS IS DISTINCT FROM 'Unknown'
    UNION ALL BY NAME
    SELECT *, 2::INT AS TARGET FROM application_test
  )
)
SELECT SK_ID_CURR, ((SK_ID_CURR IS NULL)::INT + (TARGET IS NULL)::INT + (NAME_CONTRACT_TYPE IS NULL)::INT + (CODE_GENDER IS NULL)::INT + (FLAG_OWN_CAR IS NULL)::INT + (FLAG_OWN_REALTY IS NULL)::INT + (CNT_CHILDREN IS NULL)::INT + (AMT_INCOME_TOTAL IS NULL)::INT + (AMT_CREDIT IS NULL)::INT + (AMT_ANNUITY IS NULL)::INT + (AMT_GOODS_PRICE IS NULL)::INT + (NAME_TYPE_SUITE IS NULL)::INT + (NAME_INCOME_TYPE IS NULL)::INT + (NAME_EDUCATION_TYPE IS NULL)::INT + (NAME_FAMILY_STATUS IS NULL)::INT + (NAME_HOUSING_TYPE IS NULL)::INT + (REGION_POPULATION_RELATIVE IS NULL)::INT + (DAYS_BIRTH IS NULL)::INT + (DAYS_EMPLOYED IS NULL)::INT + (DAYS_REGISTRATION IS NULL)::INT + (DAYS_ID_PUBLISH IS NULL)::INT + (OWN_CAR_AGE IS NULL)::INT + (FLAG_MOBIL IS NULL)::INT + (FLAG_EMP_PHONE IS NULL)::INT + (FLAG_WORK_PHONE IS NULL)::INT + (FLAG_PHONE IS NULL)::INT + (FLAG_EMAIL IS NULL)::INT + (OCCUPATION_TYPE IS NULL)::INT + (CNT_FAM_MEMBERS IS NULL)::INT + (REGION_RATING_CLIENT IS NULL)::INT + (WEEKDAY_APPR_PROCESS_START IS NULL)::INT + (HOUR_APPR_PROCESS_START IS NULL)::INT + (REG_CITY_NOT_WORK_CITY IS NULL)::INT + (ORGANIZATION_TYPE IS NULL)::INT + (EXT_SOURCE_1 IS NULL)::INT + (EXT_SOURCE_2 IS NULL)::INT + (EXT_SOURCE_3 IS NULL)::INT + (DAYS_LAST_PHONE_CHANGE IS NULL)::INT + (FLAG_DOCUMENT_2 IS NULL)::INT + (FLAG_DOCUMENT_3 IS NULL)::INT + (FLAG_DOCUMENT_4 IS NULL)::INT + (FLAG_DOCUMENT_5 IS NULL)::INT + (FLAG_DOCUMENT_6 IS NULL)::INT + (FLAG_DOCUMENT_7 IS NULL)::INT + (FLAG_DOCUMENT_8 IS NULL)::INT + (FLAG_DOCUMENT_9 IS NULL)::INT + (FLAG_DOCUMENT_10 IS NULL)::INT + (FLAG_DOCUMENT_11 IS NULL)::INT + (FLAG_DOCUMENT_12 IS NULL)::INT + (FLAG_DOCUMENT_13 IS NULL)::INT + (FLAG_DOCUMENT_14 IS NULL)::INT + (FLAG_DOCUMENT_15 IS NULL)::INT + (FLAG_DOCUMENT_16 IS NULL)::INT + (FLAG_DOCUMENT_17 IS NULL)::INT + (FLAG_DOCUMENT_18 IS NULL)::INT + (FLAG_DOCUMENT_19 IS NULL)::INT + (FLAG_DOCUMENT_20 IS NULL)::INT + (FLAG_DOCUMENT_21 IS NULL)::INT + (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL)::INT)::INT AS TT_NULLCOUNT
FROM s
