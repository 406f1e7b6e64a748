-- Type, row count and missing cells (NaN included) of every column of every table.
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE TARGET IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CODE_GENDER IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_CHILDREN IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_BIRTH IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_MOBIL IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_PHONE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_EMAIL IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_9' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_10' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_11' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_12' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_13' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_14' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_15' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_16' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_17' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_18' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_19' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_20' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_21' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NULL)::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))::BIGINT AS null_count FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CODE_GENDER IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_CHILDREN IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_BIRTH IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_MOBIL IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_PHONE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_EMAIL IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_9' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_10' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_11' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_12' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_13' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_14' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_15' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_16' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_17' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_18' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_19' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_20' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_21' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NULL)::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))::BIGINT AS null_count FROM application_test
UNION ALL
SELECT 'sample_submission' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM sample_submission
UNION ALL
SELECT 'sample_submission' AS table_name, 'TARGET' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE TARGET IS NULL OR isnan(TARGET))::BIGINT AS null_count FROM sample_submission
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_BUREAU IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CREDIT_ACTIVE IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CREDIT_CURRENCY IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_CREDIT IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_CREDIT_ENDDATE IS NULL OR isnan(DAYS_CREDIT_ENDDATE))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT_MAX_OVERDUE IS NULL OR isnan(AMT_CREDIT_MAX_OVERDUE))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NULL OR isnan(AMT_CREDIT_SUM_DEBT))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT_SUM_LIMIT IS NULL OR isnan(AMT_CREDIT_SUM_LIMIT))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NULL OR isnan(AMT_CREDIT_SUM_OVERDUE))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CREDIT_TYPE IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL)::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))::BIGINT AS null_count FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_BUREAU IS NULL)::BIGINT AS null_count FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL)::BIGINT AS null_count FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE STATUS IS NULL)::BIGINT AS null_count FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_APPLICATION IS NULL OR isnan(AMT_APPLICATION))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_DOWN_PAYMENT IS NULL OR isnan(AMT_DOWN_PAYMENT))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NFLAG_LAST_APPL_IN_DAY IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE RATE_DOWN_PAYMENT IS NULL OR isnan(RATE_DOWN_PAYMENT))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIMARY' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE RATE_INTEREST_PRIMARY IS NULL OR isnan(RATE_INTEREST_PRIMARY))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIVILEGED' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE RATE_INTEREST_PRIVILEGED IS NULL OR isnan(RATE_INTEREST_PRIVILEGED))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_DECISION IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PORTFOLIO' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_PORTFOLIO IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PRODUCT_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_PRODUCT_TYPE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CHANNEL_TYPE IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SELLERPLACE_AREA' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SELLERPLACE_AREA IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_SELLER_INDUSTRY IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_PAYMENT IS NULL OR isnan(CNT_PAYMENT))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE PRODUCT_COMBINATION IS NULL)::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DRAWING' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_FIRST_DRAWING IS NULL OR isnan(DAYS_FIRST_DRAWING))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_FIRST_DUE IS NULL OR isnan(DAYS_FIRST_DUE))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE_1ST_VERSION' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_LAST_DUE_1ST_VERSION IS NULL OR isnan(DAYS_LAST_DUE_1ST_VERSION))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_LAST_DUE IS NULL OR isnan(DAYS_LAST_DUE))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_TERMINATION IS NULL OR isnan(DAYS_TERMINATION))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_INSURED_ON_APPROVAL' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NFLAG_INSURED_ON_APPROVAL IS NULL OR isnan(NFLAG_INSURED_ON_APPROVAL))::BIGINT AS null_count FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL)::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_INSTALMENT IS NULL OR isnan(CNT_INSTALMENT))::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NULL OR isnan(CNT_INSTALMENT_FUTURE))::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_DPD IS NULL)::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_DPD_DEF IS NULL)::BIGINT AS null_count FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NULL OR isnan(NUM_INSTALMENT_VERSION))::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL)::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_INSTALMENT IS NULL OR isnan(DAYS_INSTALMENT))::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT))::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_INSTALMENT IS NULL OR isnan(AMT_INSTALMENT))::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_PAYMENT IS NULL OR isnan(AMT_PAYMENT))::BIGINT AS null_count FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_BALANCE IS NULL OR isnan(AMT_BALANCE))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(AMT_DRAWINGS_ATM_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_DRAWINGS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_OTHER_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_DRAWINGS_OTHER_CURRENT IS NULL OR isnan(AMT_DRAWINGS_OTHER_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_DRAWINGS_POS_CURRENT IS NULL OR isnan(AMT_DRAWINGS_POS_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_INST_MIN_REGULARITY IS NULL OR isnan(AMT_INST_MIN_REGULARITY))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_PAYMENT_CURRENT IS NULL OR isnan(AMT_PAYMENT_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_PAYMENT_TOTAL_CURRENT IS NULL OR isnan(AMT_PAYMENT_TOTAL_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECEIVABLE_PRINCIPAL' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_RECEIVABLE_PRINCIPAL IS NULL OR isnan(AMT_RECEIVABLE_PRINCIPAL))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECIVABLE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_RECIVABLE IS NULL OR isnan(AMT_RECIVABLE))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE AMT_TOTAL_RECEIVABLE IS NULL OR isnan(AMT_TOTAL_RECEIVABLE))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_ATM_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_DRAWINGS_ATM_CURRENT IS NULL OR isnan(CNT_DRAWINGS_ATM_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_OTHER_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_DRAWINGS_OTHER_CURRENT IS NULL OR isnan(CNT_DRAWINGS_OTHER_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_POS_CURRENT' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_DRAWINGS_POS_CURRENT IS NULL OR isnan(CNT_DRAWINGS_POS_CURRENT))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_INSTALMENT_MATURE_CUM' AS column_name, 'double' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE CNT_INSTALMENT_MATURE_CUM IS NULL OR isnan(CNT_INSTALMENT_MATURE_CUM))::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_DPD IS NULL)::BIGINT AS null_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE SK_DPD_DEF IS NULL)::BIGINT AS null_count FROM credit_card_balance
