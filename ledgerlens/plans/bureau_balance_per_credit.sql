-- Per outside credit: first and last month, month count and the share of each status.
SELECT SK_ID_BUREAU,
       min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       count(*)::BIGINT AS MONTHS_BALANCE_SIZE,
       avg((STATUS IS NOT DISTINCT FROM '0')::DOUBLE) AS STATUS_0_MEAN,
       avg((STATUS IS NOT DISTINCT FROM '1')::DOUBLE) AS STATUS_1_MEAN,
       avg((STATUS IS NOT DISTINCT FROM '2')::DOUBLE) AS STATUS_2_MEAN,
       avg((STATUS IS NOT DISTINCT FROM '3')::DOUBLE) AS STATUS_3_MEAN,
       avg((STATUS IS NOT DISTINCT FROM '4')::DOUBLE) AS STATUS_4_MEAN,
       avg((STATUS IS NOT DISTINCT FROM '5')::DOUBLE) AS STATUS_5_MEAN,
       avg((STATUS IS NOT DISTINCT FROM 'C')::DOUBLE) AS STATUS_C_MEAN,
       avg((STATUS IS NOT DISTINCT FROM 'X')::DOUBLE) AS STATUS_X_MEAN,
       avg((STATUS IS NULL)::DOUBLE) AS STATUS_nan_MEAN
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
