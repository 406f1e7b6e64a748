-- Exact distinct non-missing values of every column of every table.
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, count(DISTINCT TARGET)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, count(DISTINCT CODE_GENDER)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(DISTINCT FLAG_OWN_CAR)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(DISTINCT FLAG_OWN_REALTY)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, count(DISTINCT CNT_CHILDREN)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, count(DISTINCT AMT_INCOME_TOTAL)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, count(DISTINCT AMT_CREDIT)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, count(DISTINCT AMT_ANNUITY)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(DISTINCT AMT_GOODS_PRICE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(DISTINCT NAME_INCOME_TYPE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(DISTINCT NAME_EDUCATION_TYPE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(DISTINCT NAME_FAMILY_STATUS)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(DISTINCT NAME_HOUSING_TYPE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, count(DISTINCT REGION_POPULATION_RELATIVE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, count(DISTINCT DAYS_BIRTH)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, count(DISTINCT DAYS_EMPLOYED)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, count(DISTINCT DAYS_REGISTRATION)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, count(DISTINCT DAYS_ID_PUBLISH)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, count(DISTINCT OWN_CAR_AGE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, count(DISTINCT FLAG_MOBIL)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, count(DISTINCT FLAG_EMP_PHONE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, count(DISTINCT FLAG_WORK_PHONE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, count(DISTINCT FLAG_PHONE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, count(DISTINCT FLAG_EMAIL)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(DISTINCT OCCUPATION_TYPE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, count(DISTINCT CNT_FAM_MEMBERS)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, count(DISTINCT REGION_RATING_CLIENT)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(DISTINCT HOUR_APPR_PROCESS_START)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, count(DISTINCT REG_CITY_NOT_WORK_CITY)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(DISTINCT ORGANIZATION_TYPE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, count(DISTINCT EXT_SOURCE_1)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, count(DISTINCT EXT_SOURCE_2)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, count(DISTINCT EXT_SOURCE_3)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(DISTINCT DAYS_LAST_PHONE_CHANGE)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, count(DISTINCT FLAG_DOCUMENT_2)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, count(DISTINCT FLAG_DOCUMENT_3)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, count(DISTINCT FLAG_DOCUMENT_4)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, count(DISTINCT FLAG_DOCUMENT_5)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, count(DISTINCT FLAG_DOCUMENT_6)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, count(DISTINCT FLAG_DOCUMENT_7)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, count(DISTINCT FLAG_DOCUMENT_8)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_9' AS column_name, count(DISTINCT FLAG_DOCUMENT_9)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_10' AS column_name, count(DISTINCT FLAG_DOCUMENT_10)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_11' AS column_name, count(DISTINCT FLAG_DOCUMENT_11)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_12' AS column_name, count(DISTINCT FLAG_DOCUMENT_12)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_13' AS column_name, count(DISTINCT FLAG_DOCUMENT_13)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_14' AS column_name, count(DISTINCT FLAG_DOCUMENT_14)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_15' AS column_name, count(DISTINCT FLAG_DOCUMENT_15)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_16' AS column_name, count(DISTINCT FLAG_DOCUMENT_16)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_17' AS column_name, count(DISTINCT FLAG_DOCUMENT_17)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_18' AS column_name, count(DISTINCT FLAG_DOCUMENT_18)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_19' AS column_name, count(DISTINCT FLAG_DOCUMENT_19)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_20' AS column_name, count(DISTINCT FLAG_DOCUMENT_20)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_21' AS column_name, count(DISTINCT FLAG_DOCUMENT_21)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR)::BIGINT AS distinct_count FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, count(DISTINCT CODE_GENDER)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(DISTINCT FLAG_OWN_CAR)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(DISTINCT FLAG_OWN_REALTY)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, count(DISTINCT CNT_CHILDREN)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, count(DISTINCT AMT_INCOME_TOTAL)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, count(DISTINCT AMT_CREDIT)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, count(DISTINCT AMT_ANNUITY)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(DISTINCT AMT_GOODS_PRICE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(DISTINCT NAME_INCOME_TYPE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(DISTINCT NAME_EDUCATION_TYPE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(DISTINCT NAME_FAMILY_STATUS)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(DISTINCT NAME_HOUSING_TYPE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, count(DISTINCT REGION_POPULATION_RELATIVE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, count(DISTINCT DAYS_BIRTH)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, count(DISTINCT DAYS_EMPLOYED)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, count(DISTINCT DAYS_REGISTRATION)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, count(DISTINCT DAYS_ID_PUBLISH)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, count(DISTINCT OWN_CAR_AGE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, count(DISTINCT FLAG_MOBIL)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, count(DISTINCT FLAG_EMP_PHONE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, count(DISTINCT FLAG_WORK_PHONE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, count(DISTINCT FLAG_PHONE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, count(DISTINCT FLAG_EMAIL)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(DISTINCT OCCUPATION_TYPE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, count(DISTINCT CNT_FAM_MEMBERS)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, count(DISTINCT REGION_RATING_CLIENT)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(DISTINCT HOUR_APPR_PROCESS_START)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, count(DISTINCT REG_CITY_NOT_WORK_CITY)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(DISTINCT ORGANIZATION_TYPE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, count(DISTINCT EXT_SOURCE_1)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, count(DISTINCT EXT_SOURCE_2)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, count(DISTINCT EXT_SOURCE_3)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(DISTINCT DAYS_LAST_PHONE_CHANGE)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, count(DISTINCT FLAG_DOCUMENT_2)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, count(DISTINCT FLAG_DOCUMENT_3)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, count(DISTINCT FLAG_DOCUMENT_4)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, count(DISTINCT FLAG_DOCUMENT_5)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, count(DISTINCT FLAG_DOCUMENT_6)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, count(DISTINCT FLAG_DOCUMENT_7)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, count(DISTINCT FLAG_DOCUMENT_8)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_9' AS column_name, count(DISTINCT FLAG_DOCUMENT_9)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_10' AS column_name, count(DISTINCT FLAG_DOCUMENT_10)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_11' AS column_name, count(DISTINCT FLAG_DOCUMENT_11)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_12' AS column_name, count(DISTINCT FLAG_DOCUMENT_12)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_13' AS column_name, count(DISTINCT FLAG_DOCUMENT_13)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_14' AS column_name, count(DISTINCT FLAG_DOCUMENT_14)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_15' AS column_name, count(DISTINCT FLAG_DOCUMENT_15)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_16' AS column_name, count(DISTINCT FLAG_DOCUMENT_16)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_17' AS column_name, count(DISTINCT FLAG_DOCUMENT_17)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_18' AS column_name, count(DISTINCT FLAG_DOCUMENT_18)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_19' AS column_name, count(DISTINCT FLAG_DOCUMENT_19)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_20' AS column_name, count(DISTINCT FLAG_DOCUMENT_20)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_21' AS column_name, count(DISTINCT FLAG_DOCUMENT_21)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR)::BIGINT AS distinct_count FROM application_test
UNION ALL
SELECT 'sample_submission' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM sample_submission
UNION ALL
SELECT 'sample_submission' AS table_name, 'TARGET' AS column_name, count(DISTINCT TARGET)::BIGINT AS distinct_count FROM sample_submission
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, count(DISTINCT SK_ID_BUREAU)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, count(DISTINCT CREDIT_ACTIVE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, count(DISTINCT CREDIT_CURRENCY)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, count(DISTINCT DAYS_CREDIT)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, count(DISTINCT CREDIT_DAY_OVERDUE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, count(DISTINCT DAYS_CREDIT_ENDDATE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, count(DISTINCT DAYS_ENDDATE_FACT)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, count(DISTINCT AMT_CREDIT_MAX_OVERDUE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, count(DISTINCT CNT_CREDIT_PROLONG)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, count(DISTINCT AMT_CREDIT_SUM)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, count(DISTINCT AMT_CREDIT_SUM_DEBT)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, count(DISTINCT AMT_CREDIT_SUM_LIMIT)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, count(DISTINCT AMT_CREDIT_SUM_OVERDUE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, count(DISTINCT CREDIT_TYPE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, count(DISTINCT DAYS_CREDIT_UPDATE)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, count(DISTINCT AMT_ANNUITY)::BIGINT AS distinct_count FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, count(DISTINCT SK_ID_BUREAU)::BIGINT AS distinct_count FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(DISTINCT MONTHS_BALANCE)::BIGINT AS distinct_count FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, count(DISTINCT STATUS)::BIGINT AS distinct_count FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, count(DISTINCT SK_ID_PREV)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, count(DISTINCT AMT_ANNUITY)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, count(DISTINCT AMT_APPLICATION)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, count(DISTINCT AMT_CREDIT)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, count(DISTINCT AMT_DOWN_PAYMENT)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(DISTINCT AMT_GOODS_PRICE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(DISTINCT HOUR_APPR_PROCESS_START)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, count(DISTINCT FLAG_LAST_APPL_PER_CONTRACT)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, count(DISTINCT NFLAG_LAST_APPL_IN_DAY)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, count(DISTINCT RATE_DOWN_PAYMENT)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIMARY' AS column_name, count(DISTINCT RATE_INTEREST_PRIMARY)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIVILEGED' AS column_name, count(DISTINCT RATE_INTEREST_PRIVILEGED)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, count(DISTINCT NAME_CASH_LOAN_PURPOSE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, count(DISTINCT DAYS_DECISION)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, count(DISTINCT NAME_PAYMENT_TYPE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, count(DISTINCT CODE_REJECT_REASON)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, count(DISTINCT NAME_CLIENT_TYPE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, count(DISTINCT NAME_GOODS_CATEGORY)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PORTFOLIO' AS column_name, count(DISTINCT NAME_PORTFOLIO)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PRODUCT_TYPE' AS column_name, count(DISTINCT NAME_PRODUCT_TYPE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, count(DISTINCT CHANNEL_TYPE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SELLERPLACE_AREA' AS column_name, count(DISTINCT SELLERPLACE_AREA)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, count(DISTINCT NAME_SELLER_INDUSTRY)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, count(DISTINCT CNT_PAYMENT)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, count(DISTINCT NAME_YIELD_GROUP)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, count(DISTINCT PRODUCT_COMBINATION)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DRAWING' AS column_name, count(DISTINCT DAYS_FIRST_DRAWING)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, count(DISTINCT DAYS_FIRST_DUE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE_1ST_VERSION' AS column_name, count(DISTINCT DAYS_LAST_DUE_1ST_VERSION)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, count(DISTINCT DAYS_LAST_DUE)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, count(DISTINCT DAYS_TERMINATION)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_INSURED_ON_APPROVAL' AS column_name, count(DISTINCT NFLAG_INSURED_ON_APPROVAL)::BIGINT AS distinct_count FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, count(DISTINCT SK_ID_PREV)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(DISTINCT MONTHS_BALANCE)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, count(DISTINCT CNT_INSTALMENT)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, count(DISTINCT CNT_INSTALMENT_FUTURE)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, count(DISTINCT SK_DPD)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, count(DISTINCT SK_DPD_DEF)::BIGINT AS distinct_count FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, count(DISTINCT SK_ID_PREV)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, count(DISTINCT NUM_INSTALMENT_VERSION)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, count(DISTINCT NUM_INSTALMENT_NUMBER)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, count(DISTINCT DAYS_INSTALMENT)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, count(DISTINCT DAYS_ENTRY_PAYMENT)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, count(DISTINCT AMT_INSTALMENT)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, count(DISTINCT AMT_PAYMENT)::BIGINT AS distinct_count FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, count(DISTINCT SK_ID_PREV)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(DISTINCT MONTHS_BALANCE)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, count(DISTINCT AMT_BALANCE)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, count(DISTINCT AMT_CREDIT_LIMIT_ACTUAL)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, count(DISTINCT AMT_DRAWINGS_ATM_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, count(DISTINCT AMT_DRAWINGS_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_OTHER_CURRENT' AS column_name, count(DISTINCT AMT_DRAWINGS_OTHER_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, count(DISTINCT AMT_DRAWINGS_POS_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, count(DISTINCT AMT_INST_MIN_REGULARITY)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, count(DISTINCT AMT_PAYMENT_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, count(DISTINCT AMT_PAYMENT_TOTAL_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECEIVABLE_PRINCIPAL' AS column_name, count(DISTINCT AMT_RECEIVABLE_PRINCIPAL)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECIVABLE' AS column_name, count(DISTINCT AMT_RECIVABLE)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, count(DISTINCT AMT_TOTAL_RECEIVABLE)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_ATM_CURRENT' AS column_name, count(DISTINCT CNT_DRAWINGS_ATM_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, count(DISTINCT CNT_DRAWINGS_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_OTHER_CURRENT' AS column_name, count(DISTINCT CNT_DRAWINGS_OTHER_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_POS_CURRENT' AS column_name, count(DISTINCT CNT_DRAWINGS_POS_CURRENT)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_INSTALMENT_MATURE_CUM' AS column_name, count(DISTINCT CNT_INSTALMENT_MATURE_CUM)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, count(DISTINCT SK_DPD)::BIGINT AS distinct_count FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, count(DISTINCT SK_DPD_DEF)::BIGINT AS distinct_count FROM credit_card_balance
