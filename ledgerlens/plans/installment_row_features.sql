-- Per payment row: paid share, unpaid amount, days late and days early.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT,
       CASE WHEN AMT_INSTALMENT = 0 THEN
              CASE WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END
            ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_PERC,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END::DOUBLE AS DPD,
       CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END::DOUBLE AS DBD
FROM installments_payments
