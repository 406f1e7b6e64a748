WITH late AS (
    SELECT SK_ID_BUREAU, -max(MONTHS_BALANCE) AS since
    FROM bureau_balance WHERE STATUS BETWEEN '1' AND '5' AND length(STATUS) = 1 GROUP BY SK_ID_BUREAU
), credits AS (
    SELECT SK_ID_CURR, count(*) AS trades, count(*) FILTER (DAYS_CREDIT >= -365) AS recent_trades,
           count(DISTINCT CREDIT_TYPE) AS trade_types,
           count(*) FILTER (CREDIT_DAY_OVERDUE > 0 OR since IS NOT NULL) AS late_trades,
           min(since) AS months_since_late, min(-DAYS_CREDIT) AS age_min, max(-DAYS_CREDIT) AS age_max,
           avg(-DAYS_CREDIT) AS age_mean, stddev_samp(-DAYS_CREDIT) AS age_std
    FROM bureau LEFT JOIN late USING (SK_ID_BUREAU) GROUP BY SK_ID_CURR
), latest AS (
    SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL
    FROM credit_card_balance c
    WHERE MONTHS_BALANCE = (SELECT max(MONTHS_BALANCE) FROM credit_card_balance d WHERE d.SK_ID_PREV = c.SK_ID_PREV)
), held AS (
    SELECT SK_ID_CURR, count(*) AS cards, avg(AMT_BALANCE) AS card_balance_mean,
           sum(AMT_CREDIT_LIMIT_ACTUAL) - sum(AMT_BALANCE) AS card_available,
           CASE WHEN sum(AMT_CREDIT_LIMIT_ACTUAL) <> 0 THEN sum(AMT_BALANCE) / sum(AMT_CREDIT_LIMIT_ACTUAL) END AS card_utilisation
    FROM latest GROUP BY SK_ID_CURR
), applicants AS (
    SELECT SK_ID_CURR, AMT_REQ_CREDIT_BUREAU_YEAR AS inquiries FROM application_train
    UNION ALL SELECT SK_ID_CURR, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test
)
SELECT SK_ID_CURR, coalesce(trades, 0) AS trades, coalesce(recent_trades, 0) AS recent_trades,
       coalesce(trade_types, 0) AS trade_types, coalesce(late_trades, 0) AS late_trades, months_since_late,
       age_min, age_max, age_mean, age_std, inquiries, coalesce(cards, 0) AS cards,
       card_balance_mean, card_available, card_utilisation
FROM applicants LEFT JOIN credits USING (SK_ID_CURR) LEFT JOIN held USING (SK_ID_CURR)
