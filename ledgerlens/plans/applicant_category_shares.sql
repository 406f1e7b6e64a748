WITH held AS (
    SELECT SK_ID_CURR, 'bureau' AS table_name, unnest(['CREDIT_ACTIVE', 'CREDIT_CURRENCY', 'CREDIT_TYPE']) AS column_name,
           unnest([CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE]) AS value
    FROM bureau
    UNION ALL
    SELECT SK_ID_CURR, 'pos_cash_balance', 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS FROM pos_cash_balance
    UNION ALL
    SELECT SK_ID_CURR, 'credit_card_balance', 'NAME_CONTRACT_STATUS', NAME_CONTRACT_STATUS FROM credit_card_balance
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application', column_name, value
    FROM previous_application UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE,
        NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_TYPE_SUITE, NAME_CLIENT_TYPE,
        NAME_GOODS_CATEGORY, NAME_PORTFOLIO, NAME_PRODUCT_TYPE, CHANNEL_TYPE, NAME_SELLER_INDUSTRY,
        NAME_YIELD_GROUP, PRODUCT_COMBINATION))
)
SELECT SK_ID_CURR, table_name, column_name, value, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY SK_ID_CURR, table_name, column_name) AS share
FROM held
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR, table_name, column_name, value
