-- Training rows with every numeric column clamped to the scoring set's min and max.
WITH b AS (
  SELECT
         min(CNT_CHILDREN) AS lo_CNT_CHILDREN, max(CNT_CHILDREN) AS hi_CNT_CHILDREN,
         min(AMT_INCOME_TOTAL) AS lo_AMT_INCOME_TOTAL, max(AMT_INCOME_TOTAL) AS hi_AMT_INCOME_TOTAL,
         min(AMT_CREDIT) AS lo_AMT_CREDIT, max(AMT_CREDIT) AS hi_AMT_CREDIT,
         min(AMT_ANNUITY) AS lo_AMT_ANNUITY, max(AMT_ANNUITY) AS hi_AMT_ANNUITY,
         min(AMT_GOODS_PRICE) AS lo_AMT_GOODS_PRICE, max(AMT_GOODS_PRICE) AS hi_AMT_GOODS_PRICE,
         min(REGION_POPULATION_RELATIVE) AS lo_REGION_POPULATION_RELATIVE, max(REGION_POPULATION_RELATIVE) AS hi_REGION_POPULATION_RELATIVE,
         min(DAYS_BIRTH) AS lo_DAYS_BIRTH, max(DAYS_BIRTH) AS hi_DAYS_BIRTH,
         min(DAYS_EMPLOYED) AS lo_DAYS_EMPLOYED, max(DAYS_EMPLOYED) AS hi_DAYS_EMPLOYED,
         min(DAYS_REGISTRATION) AS lo_DAYS_REGISTRATION, max(DAYS_REGISTRATION) AS hi_DAYS_REGISTRATION,
         min(DAYS_ID_PUBLISH) AS lo_DAYS_ID_PUBLISH, max(DAYS_ID_PUBLISH) AS hi_DAYS_ID_PUBLISH,
         min(OWN_CAR_AGE) AS lo_OWN_CAR_AGE, max(OWN_CAR_AGE) AS hi_OWN_CAR_AGE,
         min(FLAG_MOBIL) AS lo_FLAG_MOBIL, max(FLAG_MOBIL) AS hi_FLAG_MOBIL,
         min(FLAG_EMP_PHONE) AS lo_FLAG_EMP_PHONE, max(FLAG_EMP_PHONE) AS hi_FLAG_EMP_PHONE,
         min(FLAG_WORK_PHONE) AS lo_FLAG_WORK_PHONE, max(FLAG_WORK_PHONE) AS hi_FLAG_WORK_PHONE,
         min(FLAG_PHONE) AS lo_FLAG_PHONE, max(FLAG_PHONE) AS hi_FLAG_PHONE,
         min(FLAG_EMAIL) AS lo_FLAG_EMAIL, max(FLAG_EMAIL) AS hi_FLAG_EMAIL,
         min(CNT_FAM_MEMBERS) AS lo_CNT_FAM_MEMBERS, max(CNT_FAM_MEMBERS) AS hi_CNT_FAM_MEMBERS,
         min(REGION_RATING_CLIENT) AS lo_REGION_RATING_CLIENT, max(REGION_RATING_CLIENT) AS hi_REGION_RATING_CLIENT,
         min(HOUR_APPR_PROCESS_START) AS lo_HOUR_APPR_PROCESS_START, max(HOUR_APPR_PROCESS_START) AS hi_HOUR_APPR_PROCESS_START,
         min(REG_CITY_NOT_WORK_CITY) AS lo_REG_CITY_NOT_WORK_CITY, max(REG_CITY_NOT_WORK_CITY) AS hi_REG_CITY_NOT_WORK_CITY,
         min(EXT_SOURCE_1) AS lo_EXT_SOURCE_1, max(EXT_SOURCE_1) AS hi_EXT_SOURCE_1,
         min(EXT_SOURCE_2) AS lo_EXT_SOURCE_2, max(EXT_SOURCE_2) AS hi_EXT_SOURCE_2,
         min(EXT_SOURCE_3) AS lo_EXT_SOURCE_3, max(EXT_SOURCE_3) AS hi_EXT_SOURCE_3,
         min(DAYS_LAST_PHONE_CHANGE) AS lo_DAYS_LAST_PHONE_CHANGE, max(DAYS_LAST_PHONE_CHANGE) AS hi_DAYS_LAST_PHONE_CHANGE,
         min(FLAG_DOCUMENT_2) AS lo_FLAG_DOCUMENT_2, max(FLAG_DOCUMENT_2) AS hi_FLAG_DOCUMENT_2,
         min(FLAG_DOCUMENT_3) AS lo_FLAG_DOCUMENT_3, max(FLAG_DOCUMENT_3) AS hi_FLAG_DOCUMENT_3,
         min(FLAG_DOCUMENT_4) AS lo_FLAG_DOCUMENT_4, max(FLAG_DOCUMENT_4) AS hi_FLAG_DOCUMENT_4,
         min(FLAG_DOCUMENT_5) AS lo_FLAG_DOCUMENT_5, max(FLAG_DOCUMENT_5) AS hi_FLAG_DOCUMENT_5,
         min(FLAG_DOCUMENT_6) AS lo_FLAG_DOCUMENT_6, max(FLAG_DOCUMENT_6) AS hi_FLAG_DOCUMENT_6,
         min(FLAG_DOCUMENT_7) AS lo_FLAG_DOCUMENT_7, max(FLAG_DOCUMENT_7) AS hi_FLAG_DOCUMENT_7,
         min(FLAG_DOCUMENT_8) AS lo_FLAG_DOCUMENT_8, max(FLAG_DOCUMENT_8) AS hi_FLAG_DOCUMENT_8,
         min(FLAG_DOCUMENT_9) AS lo_FLAG_DOCUMENT_9, max(FLAG_DOCUMENT_9) AS hi_FLAG_DOCUMENT_9,
         min(FLAG_DOCUMENT_10) AS lo_FLAG_DOCUMENT_10, max(FLAG_DOCUMENT_10) AS hi_FLAG_DOCUMENT_10,
         min(FLAG_DOCUMENT_11) AS lo_FLAG_DOCUMENT_11, max(FLAG_DOCUMENT_11) AS hi_FLAG_DOCUMENT_11,
         min(FLAG_DOCUMENT_12) AS lo_FLAG_DOCUMENT_12, max(FLAG_DOCUMENT_12) AS hi_FLAG_DOCUMENT_12,
         min(FLAG_DOCUMENT_13) AS lo_FLAG_DOCUMENT_13, max(FLAG_DOCUMENT_13) AS hi_FLAG_DOCUMENT_13,
         min(FLAG_DOCUMENT_14) AS lo_FLAG_DOCUMENT_14, max(FLAG_DOCUMENT_14) AS hi_FLAG_DOCUMENT_14,
         min(FLAG_DOCUMENT_15) AS lo_FLAG_DOCUMENT_15, max(FLAG_DOCUMENT_15) AS hi_FLAG_DOCUMENT_15,
         min(FLAG_DOCUMENT_16) AS lo_FLAG_DOCUMENT_16, max(FLAG_DOCUMENT_16) AS hi_FLAG_DOCUMENT_16,
         min(FLAG_DOCUMENT_17) AS lo_FLAG_DOCUMENT_17, max(FLAG_DOCUMENT_17) AS hi_FLAG_DOCUMENT_17,
         min(FLAG_DOCUMENT_18) AS lo_FLAG_DOCUMENT_18, max(FLAG_DOCUMENT_18) AS hi_FLAG_DOCUMENT_18,
         min(FLAG_DOCUMENT_19) AS lo_FLAG_DOCUMENT_19, max(FLAG_DOCUMENT_19) AS hi_FLAG_DOCUMENT_19,
         min(FLAG_DOCUMENT_20) AS lo_FLAG_DOCUMENT_20, max(FLAG_DOCUMENT_20) AS hi_FLAG_DOCUMENT_20,
         min(FLAG_DOCUMENT_21) AS lo_FLAG_DOCUMENT_21, max(FLAG_DOCUMENT_21) AS hi_FLAG_DOCUMENT_21,
         min(AMT_REQ_CREDIT_BUREAU_YEAR) AS lo_AMT_REQ_CREDIT_BUREAU_YEAR, max(AMT_REQ_CREDIT_BUREAU_YEAR) AS hi_AMT_REQ_CREDIT_BUREAU_YEAR
  FROM application_test
)
SELECT
       t.SK_ID_CURR,
       t.TARGET,
       t.NAME_CONTRACT_TYPE,
       t.CODE_GENDER,
       t.FLAG_OWN_CAR,
       t.FLAG_OWN_REALTY,
       CASE WHEN t.CNT_CHILDREN < b.lo_CNT_CHILDREN THEN b.lo_CNT_CHILDREN WHEN t.CNT_CHILDREN > b.hi_CNT_CHILDREN THEN b.hi_CNT_CHILDREN ELSE t.CNT_CHILDREN END::INT AS CNT_CHILDREN,
       CASE WHEN t.AMT_INCOME_TOTAL < b.lo_AMT_INCOME_TOTAL THEN b.lo_AMT_INCOME_TOTAL WHEN t.AMT_INCOME_TOTAL > b.hi_AMT_INCOME_TOTAL THEN b.hi_AMT_INCOME_TOTAL ELSE t.AMT_INCOME_TOTAL END::DOUBLE AS AMT_INCOME_TOTAL,
       CASE WHEN t.AMT_CREDIT < b.lo_AMT_CREDIT THEN b.lo_AMT_CREDIT WHEN t.AMT_CREDIT > b.hi_AMT_CREDIT THEN b.hi_AMT_CREDIT ELSE t.AMT_CREDIT END::DOUBLE AS AMT_CREDIT,
       CASE WHEN t.AMT_ANNUITY < b.lo_AMT_ANNUITY THEN b.lo_AMT_ANNUITY WHEN t.AMT_ANNUITY > b.hi_AMT_ANNUITY THEN b.hi_AMT_ANNUITY ELSE t.AMT_ANNUITY END::DOUBLE AS AMT_ANNUITY,
       CASE WHEN t.AMT_GOODS_PRICE < b.lo_AMT_GOODS_PRICE THEN b.lo_AMT_GOODS_PRICE WHEN t.AMT_GOODS_PRICE > b.hi_AMT_GOODS_PRICE THEN b.hi_AMT_GOODS_PRICE ELSE t.AMT_GOODS_PRICE END::DOUBLE AS AMT_GOODS_PRICE,
       t.NAME_TYPE_SUITE,
       t.NAME_INCOME_TYPE,
       t.NAME_EDUCATION_TYPE,
       t.NAME_FAMILY_STATUS,
       t.NAME_HOUSING_TYPE,
       CASE WHEN t.REGION_POPULATION_RELATIVE < b.lo_REGION_POPULATION_RELATIVE THEN b.lo_REGION_POPULATION_RELATIVE WHEN t.REGION_POPULATION_RELATIVE > b.hi_REGION_POPULATION_RELATIVE THEN b.hi_REGION_POPULATION_RELATIVE ELSE t.REGION_POPULATION_RELATIVE END::DOUBLE AS REGION_POPULATION_RELATIVE,
       CASE WHEN t.DAYS_BIRTH < b.lo_DAYS_BIRTH THEN b.lo_DAYS_BIRTH WHEN t.DAYS_BIRTH > b.hi_DAYS_BIRTH THEN b.hi_DAYS_BIRTH ELSE t.DAYS_BIRTH END::INT AS DAYS_BIRTH,
       CASE WHEN t.DAYS_EMPLOYED < b.lo_DAYS_EMPLOYED THEN b.lo_DAYS_EMPLOYED WHEN t.DAYS_EMPLOYED > b.hi_DAYS_EMPLOYED THEN b.hi_DAYS_EMPLOYED ELSE t.DAYS_EMPLOYED END::INT AS DAYS_EMPLOYED,
       CASE WHEN t.DAYS_REGISTRATION < b.lo_DAYS_REGISTRATION THEN b.lo_DAYS_REGISTRATION WHEN t.DAYS_REGISTRATION > b.hi_DAYS_REGISTRATION THEN b.hi_DAYS_REGISTRATION ELSE t.DAYS_REGISTRATION END::DOUBLE AS DAYS_REGISTRATION,
       CASE WHEN t.DAYS_ID_PUBLISH < b.lo_DAYS_ID_PUBLISH THEN b.lo_DAYS_ID_PUBLISH WHEN t.DAYS_ID_PUBLISH > b.hi_DAYS_ID_PUBLISH THEN b.hi_DAYS_ID_PUBLISH ELSE t.DAYS_ID_PUBLISH END::INT AS DAYS_ID_PUBLISH,
       CASE WHEN t.OWN_CAR_AGE < b.lo_OWN_CAR_AGE THEN b.lo_OWN_CAR_AGE WHEN t.OWN_CAR_AGE > b.hi_OWN_CAR_AGE THEN b.hi_OWN_CAR_AGE ELSE t.OWN_CAR_AGE END::DOUBLE AS OWN_CAR_AGE,
       CASE WHEN t.FLAG_MOBIL < b.lo_FLAG_MOBIL THEN b.lo_FLAG_MOBIL WHEN t.FLAG_MOBIL > b.hi_FLAG_MOBIL THEN b.hi_FLAG_MOBIL ELSE t.FLAG_MOBIL END::INT AS FLAG_MOBIL,
       CASE WHEN t.FLAG_EMP_PHONE < b.lo_FLAG_EMP_PHONE THEN b.lo_FLAG_EMP_PHONE WHEN t.FLAG_EMP_PHONE > b.hi_FLAG_EMP_PHONE THEN b.hi_FLAG_EMP_PHONE ELSE t.FLAG_EMP_PHONE END::INT AS FLAG_EMP_PHONE,
       CASE WHEN t.FLAG_WORK_PHONE < b.lo_FLAG_WORK_PHONE THEN b.lo_FLAG_WORK_PHONE WHEN t.FLAG_WORK_PHONE > b.hi_FLAG_WORK_PHONE THEN b.hi_FLAG_WORK_PHONE ELSE t.FLAG_WORK_PHONE END::INT AS FLAG_WORK_PHONE,
       CASE WHEN t.FLAG_PHONE < b.lo_FLAG_PHONE THEN b.lo_FLAG_PHONE WHEN t.FLAG_PHONE > b.hi_FLAG_PHONE THEN b.hi_FLAG_PHONE ELSE t.FLAG_PHONE END::INT AS FLAG_PHONE,
       CASE WHEN t.FLAG_EMAIL < b.lo_FLAG_EMAIL THEN b.lo_FLAG_EMAIL WHEN t.FLAG_EMAIL > b.hi_FLAG_EMAIL THEN b.hi_FLAG_EMAIL ELSE t.FLAG_EMAIL END::INT AS FLAG_EMAIL,
       t.OCCUPATION_TYPE,
       CASE WHEN t.CNT_FAM_MEMBERS < b.lo_CNT_FAM_MEMBERS THEN b.lo_CNT_FAM_MEMBERS WHEN t.CNT_FAM_MEMBERS > b.hi_CNT_FAM_MEMBERS THEN b.hi_CNT_FAM_MEMBERS ELSE t.CNT_FAM_MEMBERS END::DOUBLE AS CNT_FAM_MEMBERS,
       CASE WHEN t.REGION_RATING_CLIENT < b.lo_REGION_RATING_CLIENT THEN b.lo_REGION_RATING_CLIENT WHEN t.REGION_RATING_CLIENT > b.hi_REGION_RATING_CLIENT THEN b.hi_REGION_RATING_CLIENT ELSE t.REGION_RATING_CLIENT END::INT AS REGION_RATING_CLIENT,
       t.WEEKDAY_APPR_PROCESS_START,
       CASE WHEN t.HOUR_APPR_PROCESS_START < b.lo_HOUR_APPR_PROCESS_START THEN b.lo_HOUR_APPR_PROCESS_START WHEN t.HOUR_APPR_PROCESS_START > b.hi_HOUR_APPR_PROCESS_START THEN b.hi_HOUR_APPR_PROCESS_START ELSE t.HOUR_APPR_PROCESS_START END::INT AS HOUR_APPR_PROCESS_START,
       CASE WHEN t.REG_CITY_NOT_WORK_CITY < b.lo_REG_CITY_NOT_WORK_CITY THEN b.lo_REG_CITY_NOT_WORK_CITY WHEN t.REG_CITY_NOT_WORK_CITY > b.hi_REG_CITY_NOT_WORK_CITY THEN b.hi_REG_CITY_NOT_WORK_CITY ELSE t.REG_CITY_NOT_WORK_CITY END::INT AS REG_CITY_NOT_WORK_CITY,
       t.ORGANIZATION_TYPE,
       CASE WHEN t.EXT_SOURCE_1 < b.lo_EXT_SOURCE_1 THEN b.lo_EXT_SOURCE_1 WHEN t.EXT_SOURCE_1 > b.hi_EXT_SOURCE_1 THEN b.hi_EXT_SOURCE_1 ELSE t.EXT_SOURCE_1 END::DOUBLE AS EXT_SOURCE_1,
       CASE WHEN t.EXT_SOURCE_2 < b.lo_EXT_SOURCE_2 THEN b.lo_EXT_SOURCE_2 WHEN t.EXT_SOURCE_2 > b.hi_EXT_SOURCE_2 THEN b.hi_EXT_SOURCE_2 ELSE t.EXT_SOURCE_2 END::DOUBLE AS EXT_SOURCE_2,
       CASE WHEN t.EXT_SOURCE_3 < b.lo_EXT_SOURCE_3 THEN b.lo_EXT_SOURCE_3 WHEN t.EXT_SOURCE_3 > b.hi_EXT_SOURCE_3 THEN b.hi_EXT_SOURCE_3 ELSE t.EXT_SOURCE_3 END::DOUBLE AS EXT_SOURCE_3,
       CASE WHEN t.DAYS_LAST_PHONE_CHANGE < b.lo_DAYS_LAST_PHONE_CHANGE THEN b.lo_DAYS_LAST_PHONE_CHANGE WHEN t.DAYS_LAST_PHONE_CHANGE > b.hi_DAYS_LAST_PHONE_CHANGE THEN b.hi_DAYS_LAST_PHONE_CHANGE ELSE t.DAYS_LAST_PHONE_CHANGE END::DOUBLE AS DAYS_LAST_PHONE_CHANGE,
       CASE WHEN t.FLAG_DOCUMENT_2 < b.lo_FLAG_DOCUMENT_2 THEN b.lo_FLAG_DOCUMENT_2 WHEN t.FLAG_DOCUMENT_2 > b.hi_FLAG_DOCUMENT_2 THEN b.hi_FLAG_DOCUMENT_2 ELSE t.FLAG_DOCUMENT_2 END::INT AS FLAG_DOCUMENT_2,
       CASE WHEN t.FLAG_DOCUMENT_3 < b.lo_FLAG_DOCUMENT_3 THEN b.lo_FLAG_DOCUMENT_3 WHEN t.FLAG_DOCUMENT_3 > b.hi_FLAG_DOCUMENT_3 THEN b.hi_FLAG_DOCUMENT_3 ELSE t.FLAG_DOCUMENT_3 END::INT AS FLAG_DOCUMENT_3,
       CASE WHEN t.FLAG_DOCUMENT_4 < b.lo_FLAG_DOCUMENT_4 THEN b.lo_FLAG_DOCUMENT_4 WHEN t.FLAG_DOCUMENT_4 > b.hi_FLAG_DOCUMENT_4 THEN b.hi_FLAG_DOCUMENT_4 ELSE t.FLAG_DOCUMENT_4 END::INT AS FLAG_DOCUMENT_4,
       CASE WHEN t.FLAG_DOCUMENT_5 < b.lo_FLAG_DOCUMENT_5 THEN b.lo_FLAG_DOCUMENT_5 WHEN t.FLAG_DOCUMENT_5 > b.hi_FLAG_DOCUMENT_5 THEN b.hi_FLAG_DOCUMENT_5 ELSE t.FLAG_DOCUMENT_5 END::INT AS FLAG_DOCUMENT_5,
       CASE WHEN t.FLAG_DOCUMENT_6 < b.lo_FLAG_DOCUMENT_6 THEN b.lo_FLAG_DOCUMENT_6 WHEN t.FLAG_DOCUMENT_6 > b.hi_FLAG_DOCUMENT_6 THEN b.hi_FLAG_DOCUMENT_6 ELSE t.FLAG_DOCUMENT_6 END::INT AS FLAG_DOCUMENT_6,
       CASE WHEN t.FLAG_DOCUMENT_7 < b.lo_FLAG_DOCUMENT_7 THEN b.lo_FLAG_DOCUMENT_7 WHEN t.FLAG_DOCUMENT_7 > b.hi_FLAG_DOCUMENT_7 THEN b.hi_FLAG_DOCUMENT_7 ELSE t.FLAG_DOCUMENT_7 END::INT AS FLAG_DOCUMENT_7,
       CASE WHEN t.FLAG_DOCUMENT_8 < b.lo_FLAG_DOCUMENT_8 THEN b.lo_FLAG_DOCUMENT_8 WHEN t.FLAG_DOCUMENT_8 > b.hi_FLAG_DOCUMENT_8 THEN b.hi_FLAG_DOCUMENT_8 ELSE t.FLAG_DOCUMENT_8 END::INT AS FLAG_DOCUMENT_8,
       CASE WHEN t.FLAG_DOCUMENT_9 < b.lo_FLAG_DOCUMENT_9 THEN b.lo_FLAG_DOCUMENT_9 WHEN t.FLAG_DOCUMENT_9 > b.hi_FLAG_DOCUMENT_9 THEN b.hi_FLAG_DOCUMENT_9 ELSE t.FLAG_DOCUMENT_9 END::INT AS FLAG_DOCUMENT_9,
       CASE WHEN t.FLAG_DOCUMENT_10 < b.lo_FLAG_DOCUMENT_10 THEN b.lo_FLAG_DOCUMENT_10 WHEN t.FLAG_DOCUMENT_10 > b.hi_FLAG_DOCUMENT_10 THEN b.hi_FLAG_DOCUMENT_10 ELSE t.FLAG_DOCUMENT_10 END::INT AS FLAG_DOCUMENT_10,
       CASE WHEN t.FLAG_DOCUMENT_11 < b.lo_FLAG_DOCUMENT_11 THEN b.lo_FLAG_DOCUMENT_11 WHEN t.FLAG_DOCUMENT_11 > b.hi_FLAG_DOCUMENT_11 THEN b.hi_FLAG_DOCUMENT_11 ELSE t.FLAG_DOCUMENT_11 END::INT AS FLAG_DOCUMENT_11,
       CASE WHEN t.FLAG_DOCUMENT_12 < b.lo_FLAG_DOCUMENT_12 THEN b.lo_FLAG_DOCUMENT_12 WHEN t.FLAG_DOCUMENT_12 > b.hi_FLAG_DOCUMENT_12 THEN b.hi_FLAG_DOCUMENT_12 ELSE t.FLAG_DOCUMENT_12 END::INT AS FLAG_DOCUMENT_12,
       CASE WHEN t.FLAG_DOCUMENT_13 < b.lo_FLAG_DOCUMENT_13 THEN b.lo_FLAG_DOCUMENT_13 WHEN t.FLAG_DOCUMENT_13 > b.hi_FLAG_DOCUMENT_13 THEN b.hi_FLAG_DOCUMENT_13 ELSE t.FLAG_DOCUMENT_13 END::INT AS FLAG_DOCUMENT_13,
       CASE WHEN t.FLAG_DOCUMENT_14 < b.lo_FLAG_DOCUMENT_14 THEN b.lo_FLAG_DOCUMENT_14 WHEN t.FLAG_DOCUMENT_14 > b.hi_FLAG_DOCUMENT_14 THEN b.hi_FLAG_DOCUMENT_14 ELSE t.FLAG_DOCUMENT_14 END::INT AS FLAG_DOCUMENT_14,
       CASE WHEN t.FLAG_DOCUMENT_15 < b.lo_FLAG_DOCUMENT_15 THEN b.lo_FLAG_DOCUMENT_15 WHEN t.FLAG_DOCUMENT_15 > b.hi_FLAG_DOCUMENT_15 THEN b.hi_FLAG_DOCUMENT_15 ELSE t.FLAG_DOCUMENT_15 END::INT AS FLAG_DOCUMENT_15,
       CASE WHEN t.FLAG_DOCUMENT_16 < b.lo_FLAG_DOCUMENT_16 THEN b.lo_FLAG_DOCUMENT_16 WHEN t.FLAG_DOCUMENT_16 > b.hi_FLAG_DOCUMENT_16 THEN b.hi_FLAG_DOCUMENT_16 ELSE t.FLAG_DOCUMENT_16 END::INT AS FLAG_DOCUMENT_16,
       CASE WHEN t.FLAG_DOCUMENT_17 < b.lo_FLAG_DOCUMENT_17 THEN b.lo_FLAG_DOCUMENT_17 WHEN t.FLAG_DOCUMENT_17 > b.hi_FLAG_DOCUMENT_17 THEN b.hi_FLAG_DOCUMENT_17 ELSE t.FLAG_DOCUMENT_17 END::INT AS FLAG_DOCUMENT_17,
       CASE WHEN t.FLAG_DOCUMENT_18 < b.lo_FLAG_DOCUMENT_18 THEN b.lo_FLAG_DOCUMENT_18 WHEN t.FLAG_DOCUMENT_18 > b.hi_FLAG_DOCUMENT_18 THEN b.hi_FLAG_DOCUMENT_18 ELSE t.FLAG_DOCUMENT_18 END::INT AS FLAG_DOCUMENT_18,
       CASE WHEN t.FLAG_DOCUMENT_19 < b.lo_FLAG_DOCUMENT_19 THEN b.lo_FLAG_DOCUMENT_19 WHEN t.FLAG_DOCUMENT_19 > b.hi_FLAG_DOCUMENT_19 THEN b.hi_FLAG_DOCUMENT_19 ELSE t.FLAG_DOCUMENT_19 END::INT AS FLAG_DOCUMENT_19,
       CASE WHEN t.FLAG_DOCUMENT_20 < b.lo_FLAG_DOCUMENT_20 THEN b.lo_FLAG_DOCUMENT_20 WHEN t.FLAG_DOCUMENT_20 > b.hi_FLAG_DOCUMENT_20 THEN b.hi_FLAG_DOCUMENT_20 ELSE t.FLAG_DOCUMENT_20 END::INT AS FLAG_DOCUMENT_20,
       CASE WHEN t.FLAG_DOCUMENT_21 < b.lo_FLAG_DOCUMENT_21 THEN b.lo_FLAG_DOCUMENT_21 WHEN t.FLAG_DOCUMENT_21 > b.hi_FLAG_DOCUMENT_21 THEN b.hi_FLAG_DOCUMENT_21 ELSE t.FLAG_DOCUMENT_21 END::INT AS FLAG_DOCUMENT_21,
       CASE WHEN t.AMT_REQ_CREDIT_BUREAU_YEAR < b.lo_AMT_REQ_CREDIT_BUREAU_YEAR THEN b.lo_AMT_REQ_CREDIT_BUREAU_YEAR WHEN t.AMT_REQ_CREDIT_BUREAU_YEAR > b.hi_AMT_REQ_CREDIT_BUREAU_YEAR THEN b.hi_AMT_REQ_CREDIT_BUREAU_YEAR ELSE t.AMT_REQ_CREDIT_BUREAU_YEAR END::DOUBLE AS AMT_REQ_CREDIT_BUREAU_YEAR
FROM application_train t, b
