-- Per history table: rows, repeated rows (all columns, nulls equal), missing and orphan parent keys.
SELECT 'bureau' AS table_name,
       (SELECT count(*) FROM bureau) AS rows_read,
       (SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS repeated_rows,
       (SELECT count(*) FROM bureau WHERE SK_ID_CURR IS NULL) AS null_parent_rows,
       (SELECT count(*) FROM bureau h WHERE h.SK_ID_CURR IS NOT NULL AND h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'bureau_balance' AS table_name,
       (SELECT count(*) FROM bureau_balance) AS rows_read,
       (SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS repeated_rows,
       (SELECT count(*) FROM bureau_balance WHERE SK_ID_BUREAU IS NULL) AS null_parent_rows,
       (SELECT count(*) FROM bureau_balance h WHERE h.SK_ID_BUREAU IS NOT NULL AND h.SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM (SELECT DISTINCT SK_ID_BUREAU FROM bureau) p WHERE SK_ID_BUREAU IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'previous_application' AS table_name,
       (SELECT count(*) FROM previous_application) AS rows_read,
       (SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS repeated_rows,
       (SELECT count(*) FROM previous_application WHERE SK_ID_CURR IS NULL) AS null_parent_rows,
       (SELECT count(*) FROM previous_application h WHERE h.SK_ID_CURR IS NOT NULL AND h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'pos_cash_balance' AS table_name,
       (SELECT count(*) FROM pos_cash_balance) AS rows_read,
       (SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS repeated_rows,
       (SELECT count(*) FROM pos_cash_balance WHERE SK_ID_CURR IS NULL) AS null_parent_rows,
       (SELECT count(*) FROM pos_cash_balance h WHERE h.SK_ID_CURR IS NOT NULL AND h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'installments_payments' AS table_name,
       (SELECT count(*) FROM installments_payments) AS rows_read,
       (SELECT count(*) FROM installments_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS repeated_rows,
       (SELECT count(*) FROM installments_payments WHERE SK_ID_CURR IS NULL) AS null_parent_rows,
       (SELECT count(*) FROM installments_payments h WHERE h.SK_ID_CURR IS NOT NULL AND h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'credit_card_balance' AS table_name,
       (SELECT count(*) FROM credit_card_balance) AS rows_read,
       (SELECT count(*) FROM credit_card_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS repeated_rows,
       (SELECT count(*) FROM credit_card_balance WHERE SK_ID_CURR IS NULL) AS null_parent_rows,
       (SELECT count(*) FROM credit_card_balance h WHERE h.SK_ID_CURR IS NOT NULL AND h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows
