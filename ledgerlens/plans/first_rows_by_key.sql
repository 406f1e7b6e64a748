-- The first 1,000 payment rows in key order, with their 1-based position.
SELECT (row_number() OVER (ORDER BY SK_ID_CURR NULLS FIRST, SK_ID_PREV NULLS FIRST, NUM_INSTALMENT_NUMBER NULLS FIRST,
          NUM_INSTALMENT_VERSION NULLS FIRST, DAYS_INSTALMENT NULLS FIRST, DAYS_ENTRY_PAYMENT NULLS FIRST,
          AMT_INSTALMENT NULLS FIRST, AMT_PAYMENT NULLS FIRST))::INT AS rn, *
FROM installments_payments
QUALIFY rn <= 1000
