-- One row per text column and value, plus each column's missing-value indicator.
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, 'NAME_CONTRACT_TYPE_' || NAME_CONTRACT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'application_train', 'NAME_CONTRACT_TYPE', NULL, 'NAME_CONTRACT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, CODE_GENDER AS value, 'CODE_GENDER_' || CODE_GENDER AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER
UNION ALL
SELECT 'application_train', 'CODE_GENDER', NULL, 'CODE_GENDER_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS value, 'FLAG_OWN_CAR_' || FLAG_OWN_CAR AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR
UNION ALL
SELECT 'application_train', 'FLAG_OWN_CAR', NULL, 'FLAG_OWN_CAR_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS value, 'FLAG_OWN_REALTY_' || FLAG_OWN_REALTY AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY
UNION ALL
SELECT 'application_train', 'FLAG_OWN_REALTY', NULL, 'FLAG_OWN_REALTY_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS value, 'NAME_TYPE_SUITE_' || NAME_TYPE_SUITE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE
UNION ALL
SELECT 'application_train', 'NAME_TYPE_SUITE', NULL, 'NAME_TYPE_SUITE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value, 'NAME_INCOME_TYPE_' || NAME_INCOME_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE
UNION ALL
SELECT 'application_train', 'NAME_INCOME_TYPE', NULL, 'NAME_INCOME_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value, 'NAME_EDUCATION_TYPE_' || NAME_EDUCATION_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'application_train', 'NAME_EDUCATION_TYPE', NULL, 'NAME_EDUCATION_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS value, 'NAME_FAMILY_STATUS_' || NAME_FAMILY_STATUS AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'application_train', 'NAME_FAMILY_STATUS', NULL, 'NAME_FAMILY_STATUS_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS value, 'NAME_HOUSING_TYPE_' || NAME_HOUSING_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE
UNION ALL
SELECT 'application_train', 'NAME_HOUSING_TYPE', NULL, 'NAME_HOUSING_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS value, 'OCCUPATION_TYPE_' || OCCUPATION_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE
UNION ALL
SELECT 'application_train', 'OCCUPATION_TYPE', NULL, 'OCCUPATION_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS value, 'WEEKDAY_APPR_PROCESS_START_' || WEEKDAY_APPR_PROCESS_START AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'application_train', 'WEEKDAY_APPR_PROCESS_START', NULL, 'WEEKDAY_APPR_PROCESS_START_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS value, 'ORGANIZATION_TYPE_' || ORGANIZATION_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_train) AS row_share FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE
UNION ALL
SELECT 'application_train', 'ORGANIZATION_TYPE', NULL, 'ORGANIZATION_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, 'NAME_CONTRACT_TYPE_' || NAME_CONTRACT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'application_test', 'NAME_CONTRACT_TYPE', NULL, 'NAME_CONTRACT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, CODE_GENDER AS value, 'CODE_GENDER_' || CODE_GENDER AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER
UNION ALL
SELECT 'application_test', 'CODE_GENDER', NULL, 'CODE_GENDER_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS value, 'FLAG_OWN_CAR_' || FLAG_OWN_CAR AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR
UNION ALL
SELECT 'application_test', 'FLAG_OWN_CAR', NULL, 'FLAG_OWN_CAR_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, FLAG_OWN_REALTY AS value, 'FLAG_OWN_REALTY_' || FLAG_OWN_REALTY AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY
UNION ALL
SELECT 'application_test', 'FLAG_OWN_REALTY', NULL, 'FLAG_OWN_REALTY_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS value, 'NAME_TYPE_SUITE_' || NAME_TYPE_SUITE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE
UNION ALL
SELECT 'application_test', 'NAME_TYPE_SUITE', NULL, 'NAME_TYPE_SUITE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value, 'NAME_INCOME_TYPE_' || NAME_INCOME_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE
UNION ALL
SELECT 'application_test', 'NAME_INCOME_TYPE', NULL, 'NAME_INCOME_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value, 'NAME_EDUCATION_TYPE_' || NAME_EDUCATION_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'application_test', 'NAME_EDUCATION_TYPE', NULL, 'NAME_EDUCATION_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS value, 'NAME_FAMILY_STATUS_' || NAME_FAMILY_STATUS AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'application_test', 'NAME_FAMILY_STATUS', NULL, 'NAME_FAMILY_STATUS_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS value, 'NAME_HOUSING_TYPE_' || NAME_HOUSING_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE
UNION ALL
SELECT 'application_test', 'NAME_HOUSING_TYPE', NULL, 'NAME_HOUSING_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS value, 'OCCUPATION_TYPE_' || OCCUPATION_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE
UNION ALL
SELECT 'application_test', 'OCCUPATION_TYPE', NULL, 'OCCUPATION_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS value, 'WEEKDAY_APPR_PROCESS_START_' || WEEKDAY_APPR_PROCESS_START AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'application_test', 'WEEKDAY_APPR_PROCESS_START', NULL, 'WEEKDAY_APPR_PROCESS_START_nan', NULL::DOUBLE
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS value, 'ORGANIZATION_TYPE_' || ORGANIZATION_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM application_test) AS row_share FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE
UNION ALL
SELECT 'application_test', 'ORGANIZATION_TYPE', NULL, 'ORGANIZATION_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS value, 'CREDIT_ACTIVE_' || CREDIT_ACTIVE AS indicator_name, count(*) / (SELECT count(*) FROM bureau) AS row_share FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL GROUP BY CREDIT_ACTIVE
UNION ALL
SELECT 'bureau', 'CREDIT_ACTIVE', NULL, 'CREDIT_ACTIVE_nan', NULL::DOUBLE
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, CREDIT_CURRENCY AS value, 'CREDIT_CURRENCY_' || CREDIT_CURRENCY AS indicator_name, count(*) / (SELECT count(*) FROM bureau) AS row_share FROM bureau WHERE CREDIT_CURRENCY IS NOT NULL GROUP BY CREDIT_CURRENCY
UNION ALL
SELECT 'bureau', 'CREDIT_CURRENCY', NULL, 'CREDIT_CURRENCY_nan', NULL::DOUBLE
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, CREDIT_TYPE AS value, 'CREDIT_TYPE_' || CREDIT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM bureau) AS row_share FROM bureau WHERE CREDIT_TYPE IS NOT NULL GROUP BY CREDIT_TYPE
UNION ALL
SELECT 'bureau', 'CREDIT_TYPE', NULL, 'CREDIT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, STATUS AS value, 'STATUS_' || STATUS AS indicator_name, count(*) / (SELECT count(*) FROM bureau_balance) AS row_share FROM bureau_balance WHERE STATUS IS NOT NULL GROUP BY STATUS
UNION ALL
SELECT 'bureau_balance', 'STATUS', NULL, 'STATUS_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value, 'NAME_CONTRACT_TYPE_' || NAME_CONTRACT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'previous_application', 'NAME_CONTRACT_TYPE', NULL, 'NAME_CONTRACT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, WEEKDAY_APPR_PROCESS_START AS value, 'WEEKDAY_APPR_PROCESS_START_' || WEEKDAY_APPR_PROCESS_START AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'previous_application', 'WEEKDAY_APPR_PROCESS_START', NULL, 'WEEKDAY_APPR_PROCESS_START_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, FLAG_LAST_APPL_PER_CONTRACT AS value, 'FLAG_LAST_APPL_PER_CONTRACT_' || FLAG_LAST_APPL_PER_CONTRACT AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT IS NOT NULL GROUP BY FLAG_LAST_APPL_PER_CONTRACT
UNION ALL
SELECT 'previous_application', 'FLAG_LAST_APPL_PER_CONTRACT', NULL, 'FLAG_LAST_APPL_PER_CONTRACT_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, NAME_CASH_LOAN_PURPOSE AS value, 'NAME_CASH_LOAN_PURPOSE_' || NAME_CASH_LOAN_PURPOSE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_CASH_LOAN_PURPOSE IS NOT NULL GROUP BY NAME_CASH_LOAN_PURPOSE
UNION ALL
SELECT 'previous_application', 'NAME_CASH_LOAN_PURPOSE', NULL, 'NAME_CASH_LOAN_PURPOSE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, 'NAME_CONTRACT_STATUS_' || NAME_CONTRACT_STATUS AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'previous_application', 'NAME_CONTRACT_STATUS', NULL, 'NAME_CONTRACT_STATUS_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, NAME_PAYMENT_TYPE AS value, 'NAME_PAYMENT_TYPE_' || NAME_PAYMENT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_PAYMENT_TYPE IS NOT NULL GROUP BY NAME_PAYMENT_TYPE
UNION ALL
SELECT 'previous_application', 'NAME_PAYMENT_TYPE', NULL, 'NAME_PAYMENT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, CODE_REJECT_REASON AS value, 'CODE_REJECT_REASON_' || CODE_REJECT_REASON AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE CODE_REJECT_REASON IS NOT NULL GROUP BY CODE_REJECT_REASON
UNION ALL
SELECT 'previous_application', 'CODE_REJECT_REASON', NULL, 'CODE_REJECT_REASON_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, NAME_TYPE_SUITE AS value, 'NAME_TYPE_SUITE_' || NAME_TYPE_SUITE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE
UNION ALL
SELECT 'previous_application', 'NAME_TYPE_SUITE', NULL, 'NAME_TYPE_SUITE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, NAME_CLIENT_TYPE AS value, 'NAME_CLIENT_TYPE_' || NAME_CLIENT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_CLIENT_TYPE IS NOT NULL GROUP BY NAME_CLIENT_TYPE
UNION ALL
SELECT 'previous_application', 'NAME_CLIENT_TYPE', NULL, 'NAME_CLIENT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, NAME_GOODS_CATEGORY AS value, 'NAME_GOODS_CATEGORY_' || NAME_GOODS_CATEGORY AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_GOODS_CATEGORY IS NOT NULL GROUP BY NAME_GOODS_CATEGORY
UNION ALL
SELECT 'previous_application', 'NAME_GOODS_CATEGORY', NULL, 'NAME_GOODS_CATEGORY_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PORTFOLIO' AS column_name, NAME_PORTFOLIO AS value, 'NAME_PORTFOLIO_' || NAME_PORTFOLIO AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_PORTFOLIO IS NOT NULL GROUP BY NAME_PORTFOLIO
UNION ALL
SELECT 'previous_application', 'NAME_PORTFOLIO', NULL, 'NAME_PORTFOLIO_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PRODUCT_TYPE' AS column_name, NAME_PRODUCT_TYPE AS value, 'NAME_PRODUCT_TYPE_' || NAME_PRODUCT_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_PRODUCT_TYPE IS NOT NULL GROUP BY NAME_PRODUCT_TYPE
UNION ALL
SELECT 'previous_application', 'NAME_PRODUCT_TYPE', NULL, 'NAME_PRODUCT_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, CHANNEL_TYPE AS value, 'CHANNEL_TYPE_' || CHANNEL_TYPE AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE CHANNEL_TYPE IS NOT NULL GROUP BY CHANNEL_TYPE
UNION ALL
SELECT 'previous_application', 'CHANNEL_TYPE', NULL, 'CHANNEL_TYPE_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, NAME_SELLER_INDUSTRY AS value, 'NAME_SELLER_INDUSTRY_' || NAME_SELLER_INDUSTRY AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_SELLER_INDUSTRY IS NOT NULL GROUP BY NAME_SELLER_INDUSTRY
UNION ALL
SELECT 'previous_application', 'NAME_SELLER_INDUSTRY', NULL, 'NAME_SELLER_INDUSTRY_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, NAME_YIELD_GROUP AS value, 'NAME_YIELD_GROUP_' || NAME_YIELD_GROUP AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE NAME_YIELD_GROUP IS NOT NULL GROUP BY NAME_YIELD_GROUP
UNION ALL
SELECT 'previous_application', 'NAME_YIELD_GROUP', NULL, 'NAME_YIELD_GROUP_nan', NULL::DOUBLE
UNION ALL
SELECT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, PRODUCT_COMBINATION AS value, 'PRODUCT_COMBINATION_' || PRODUCT_COMBINATION AS indicator_name, count(*) / (SELECT count(*) FROM previous_application) AS row_share FROM previous_application WHERE PRODUCT_COMBINATION IS NOT NULL GROUP BY PRODUCT_COMBINATION
UNION ALL
SELECT 'previous_application', 'PRODUCT_COMBINATION', NULL, 'PRODUCT_COMBINATION_nan', NULL::DOUBLE
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, 'NAME_CONTRACT_STATUS_' || NAME_CONTRACT_STATUS AS indicator_name, count(*) / (SELECT count(*) FROM pos_cash_balance) AS row_share FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'pos_cash_balance', 'NAME_CONTRACT_STATUS', NULL, 'NAME_CONTRACT_STATUS_nan', NULL::DOUBLE
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, NAME_CONTRACT_STATUS AS value, 'NAME_CONTRACT_STATUS_' || NAME_CONTRACT_STATUS AS indicator_name, count(*) / (SELECT count(*) FROM credit_card_balance) AS row_share FROM credit_card_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'credit_card_balance', 'NAME_CONTRACT_STATUS', NULL, 'NAME_CONTRACT_STATUS_nan', NULL::DOUBLE
