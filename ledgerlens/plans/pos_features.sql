SELECT SK_ID_CURR,
       max(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MEAN,
       count(*) AS POS_MONTHS_BALANCE_SIZE,
       max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN,
       max(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       count(*) AS POS_COUNT
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
