-- Text columns worth coding as integers: no nulls and at most half as many distinct values as rows.
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) = 0 AND count(DISTINCT NAME_CONTRACT_TYPE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CODE_GENDER)::BIGINT AS distinct_count, count(*) FILTER (WHERE CODE_GENDER IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CODE_GENDER IS NULL) = 0 AND count(DISTINCT CODE_GENDER) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT FLAG_OWN_CAR)::BIGINT AS distinct_count, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) = 0 AND count(DISTINCT FLAG_OWN_CAR) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT FLAG_OWN_REALTY)::BIGINT AS distinct_count, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) = 0 AND count(DISTINCT FLAG_OWN_REALTY) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) = 0 AND count(DISTINCT NAME_TYPE_SUITE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_INCOME_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) = 0 AND count(DISTINCT NAME_INCOME_TYPE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_EDUCATION_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) = 0 AND count(DISTINCT NAME_EDUCATION_TYPE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_FAMILY_STATUS)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) = 0 AND count(DISTINCT NAME_FAMILY_STATUS) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_HOUSING_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) = 0 AND count(DISTINCT NAME_HOUSING_TYPE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT OCCUPATION_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) = 0 AND count(DISTINCT OCCUPATION_TYPE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS distinct_count, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) = 0 AND count(DISTINCT WEEKDAY_APPR_PROCESS_START) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT ORGANIZATION_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) = 0 AND count(DISTINCT ORGANIZATION_TYPE) <= 0.5 * count(*)) AS encoded FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) = 0 AND count(DISTINCT NAME_CONTRACT_TYPE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CODE_GENDER)::BIGINT AS distinct_count, count(*) FILTER (WHERE CODE_GENDER IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CODE_GENDER IS NULL) = 0 AND count(DISTINCT CODE_GENDER) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT FLAG_OWN_CAR)::BIGINT AS distinct_count, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) = 0 AND count(DISTINCT FLAG_OWN_CAR) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT FLAG_OWN_REALTY)::BIGINT AS distinct_count, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL) = 0 AND count(DISTINCT FLAG_OWN_REALTY) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) = 0 AND count(DISTINCT NAME_TYPE_SUITE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_INCOME_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL) = 0 AND count(DISTINCT NAME_INCOME_TYPE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_EDUCATION_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL) = 0 AND count(DISTINCT NAME_EDUCATION_TYPE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_FAMILY_STATUS)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL) = 0 AND count(DISTINCT NAME_FAMILY_STATUS) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_HOUSING_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL) = 0 AND count(DISTINCT NAME_HOUSING_TYPE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT OCCUPATION_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) = 0 AND count(DISTINCT OCCUPATION_TYPE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS distinct_count, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) = 0 AND count(DISTINCT WEEKDAY_APPR_PROCESS_START) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT ORGANIZATION_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL) = 0 AND count(DISTINCT ORGANIZATION_TYPE) <= 0.5 * count(*)) AS encoded FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CREDIT_ACTIVE)::BIGINT AS distinct_count, count(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CREDIT_ACTIVE IS NULL) = 0 AND count(DISTINCT CREDIT_ACTIVE) <= 0.5 * count(*)) AS encoded FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CREDIT_CURRENCY)::BIGINT AS distinct_count, count(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CREDIT_CURRENCY IS NULL) = 0 AND count(DISTINCT CREDIT_CURRENCY) <= 0.5 * count(*)) AS encoded FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CREDIT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE CREDIT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CREDIT_TYPE IS NULL) = 0 AND count(DISTINCT CREDIT_TYPE) <= 0.5 * count(*)) AS encoded FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT STATUS)::BIGINT AS distinct_count, count(*) FILTER (WHERE STATUS IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE STATUS IS NULL) = 0 AND count(DISTINCT STATUS) <= 0.5 * count(*)) AS encoded FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) = 0 AND count(DISTINCT NAME_CONTRACT_TYPE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS distinct_count, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) = 0 AND count(DISTINCT WEEKDAY_APPR_PROCESS_START) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT FLAG_LAST_APPL_PER_CONTRACT)::BIGINT AS distinct_count, count(*) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NULL) = 0 AND count(DISTINCT FLAG_LAST_APPL_PER_CONTRACT) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CASH_LOAN_PURPOSE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) = 0 AND count(DISTINCT NAME_CASH_LOAN_PURPOSE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) = 0 AND count(DISTINCT NAME_CONTRACT_STATUS) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_PAYMENT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) = 0 AND count(DISTINCT NAME_PAYMENT_TYPE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CODE_REJECT_REASON)::BIGINT AS distinct_count, count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) = 0 AND count(DISTINCT CODE_REJECT_REASON) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) = 0 AND count(DISTINCT NAME_TYPE_SUITE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CLIENT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) = 0 AND count(DISTINCT NAME_CLIENT_TYPE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_GOODS_CATEGORY)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL) = 0 AND count(DISTINCT NAME_GOODS_CATEGORY) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PORTFOLIO' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_PORTFOLIO)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_PORTFOLIO IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_PORTFOLIO IS NULL) = 0 AND count(DISTINCT NAME_PORTFOLIO) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PRODUCT_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_PRODUCT_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_PRODUCT_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_PRODUCT_TYPE IS NULL) = 0 AND count(DISTINCT NAME_PRODUCT_TYPE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT CHANNEL_TYPE)::BIGINT AS distinct_count, count(*) FILTER (WHERE CHANNEL_TYPE IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE CHANNEL_TYPE IS NULL) = 0 AND count(DISTINCT CHANNEL_TYPE) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_SELLER_INDUSTRY)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_SELLER_INDUSTRY IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_SELLER_INDUSTRY IS NULL) = 0 AND count(DISTINCT NAME_SELLER_INDUSTRY) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_YIELD_GROUP)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) = 0 AND count(DISTINCT NAME_YIELD_GROUP) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT PRODUCT_COMBINATION)::BIGINT AS distinct_count, count(*) FILTER (WHERE PRODUCT_COMBINATION IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE PRODUCT_COMBINATION IS NULL) = 0 AND count(DISTINCT PRODUCT_COMBINATION) <= 0.5 * count(*)) AS encoded FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) = 0 AND count(DISTINCT NAME_CONTRACT_STATUS) <= 0.5 * count(*)) AS encoded FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(*)::BIGINT AS row_count, count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS distinct_count, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) > 0 AS has_null, (count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) = 0 AND count(DISTINCT NAME_CONTRACT_STATUS) <= 0.5 * count(*)) AS encoded FROM credit_card_balance
