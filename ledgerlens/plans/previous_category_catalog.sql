-- Sorted distinct values (a trailing null if any) and their number per text column of earlier applications.
SELECT 'NAME_CONTRACT_TYPE' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_CONTRACT_TYPE) FILTER (WHERE NAME_CONTRACT_TYPE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_CONTRACT_TYPE) FILTER (WHERE NAME_CONTRACT_TYPE IS NOT NULL)) END AS "values", count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS feature, CASE WHEN count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL) > 0 THEN list_sort(list(DISTINCT WEEKDAY_APPR_PROCESS_START) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT WEEKDAY_APPR_PROCESS_START) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL)) END AS "values", count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'FLAG_LAST_APPL_PER_CONTRACT' AS feature, CASE WHEN count(*) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NULL) > 0 THEN list_sort(list(DISTINCT FLAG_LAST_APPL_PER_CONTRACT) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT FLAG_LAST_APPL_PER_CONTRACT) FILTER (WHERE FLAG_LAST_APPL_PER_CONTRACT IS NOT NULL)) END AS "values", count(DISTINCT FLAG_LAST_APPL_PER_CONTRACT)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_CASH_LOAN_PURPOSE' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_CASH_LOAN_PURPOSE) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_CASH_LOAN_PURPOSE) FILTER (WHERE NAME_CASH_LOAN_PURPOSE IS NOT NULL)) END AS "values", count(DISTINCT NAME_CASH_LOAN_PURPOSE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_CONTRACT_STATUS' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_CONTRACT_STATUS) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_CONTRACT_STATUS) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL)) END AS "values", count(DISTINCT NAME_CONTRACT_STATUS)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_PAYMENT_TYPE' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_PAYMENT_TYPE) FILTER (WHERE NAME_PAYMENT_TYPE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_PAYMENT_TYPE) FILTER (WHERE NAME_PAYMENT_TYPE IS NOT NULL)) END AS "values", count(DISTINCT NAME_PAYMENT_TYPE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'CODE_REJECT_REASON' AS feature, CASE WHEN count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL) > 0 THEN list_sort(list(DISTINCT CODE_REJECT_REASON) FILTER (WHERE CODE_REJECT_REASON IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT CODE_REJECT_REASON) FILTER (WHERE CODE_REJECT_REASON IS NOT NULL)) END AS "values", count(DISTINCT CODE_REJECT_REASON)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_TYPE_SUITE) FILTER (WHERE NAME_TYPE_SUITE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_TYPE_SUITE) FILTER (WHERE NAME_TYPE_SUITE IS NOT NULL)) END AS "values", count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_CLIENT_TYPE' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_CLIENT_TYPE) FILTER (WHERE NAME_CLIENT_TYPE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_CLIENT_TYPE) FILTER (WHERE NAME_CLIENT_TYPE IS NOT NULL)) END AS "values", count(DISTINCT NAME_CLIENT_TYPE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_GOODS_CATEGORY' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_GOODS_CATEGORY) FILTER (WHERE NAME_GOODS_CATEGORY IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_GOODS_CATEGORY) FILTER (WHERE NAME_GOODS_CATEGORY IS NOT NULL)) END AS "values", count(DISTINCT NAME_GOODS_CATEGORY)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_PORTFOLIO' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_PORTFOLIO IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_PORTFOLIO) FILTER (WHERE NAME_PORTFOLIO IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_PORTFOLIO) FILTER (WHERE NAME_PORTFOLIO IS NOT NULL)) END AS "values", count(DISTINCT NAME_PORTFOLIO)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_PRODUCT_TYPE' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_PRODUCT_TYPE IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_PRODUCT_TYPE) FILTER (WHERE NAME_PRODUCT_TYPE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_PRODUCT_TYPE) FILTER (WHERE NAME_PRODUCT_TYPE IS NOT NULL)) END AS "values", count(DISTINCT NAME_PRODUCT_TYPE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'CHANNEL_TYPE' AS feature, CASE WHEN count(*) FILTER (WHERE CHANNEL_TYPE IS NULL) > 0 THEN list_sort(list(DISTINCT CHANNEL_TYPE) FILTER (WHERE CHANNEL_TYPE IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT CHANNEL_TYPE) FILTER (WHERE CHANNEL_TYPE IS NOT NULL)) END AS "values", count(DISTINCT CHANNEL_TYPE)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_SELLER_INDUSTRY' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_SELLER_INDUSTRY IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_SELLER_INDUSTRY) FILTER (WHERE NAME_SELLER_INDUSTRY IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_SELLER_INDUSTRY) FILTER (WHERE NAME_SELLER_INDUSTRY IS NOT NULL)) END AS "values", count(DISTINCT NAME_SELLER_INDUSTRY)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'NAME_YIELD_GROUP' AS feature, CASE WHEN count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL) > 0 THEN list_sort(list(DISTINCT NAME_YIELD_GROUP) FILTER (WHERE NAME_YIELD_GROUP IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT NAME_YIELD_GROUP) FILTER (WHERE NAME_YIELD_GROUP IS NOT NULL)) END AS "values", count(DISTINCT NAME_YIELD_GROUP)::BIGINT AS types FROM previous_application
UNION ALL
SELECT 'PRODUCT_COMBINATION' AS feature, CASE WHEN count(*) FILTER (WHERE PRODUCT_COMBINATION IS NULL) > 0 THEN list_sort(list(DISTINCT PRODUCT_COMBINATION) FILTER (WHERE PRODUCT_COMBINATION IS NOT NULL)) || [NULL] ELSE list_sort(list(DISTINCT PRODUCT_COMBINATION) FILTER (WHERE PRODUCT_COMBINATION IS NOT NULL)) END AS "values", count(DISTINCT PRODUCT_COMBINATION)::BIGINT AS types FROM previous_application
