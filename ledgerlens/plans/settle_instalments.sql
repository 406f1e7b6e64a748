-- Per instalment: part payments, the open amount, the day it was settled and how late that was.
WITH sent AS (SELECT DISTINCT * FROM installments_payments),
by_day AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
         CASE WHEN AMT_PAYMENT IS NOT NULL THEN DAYS_ENTRY_PAYMENT END AS day,
         count(*) FILTER (WHERE AMT_PAYMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL) AS n,
         sum(AMT_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL) AS amount
  FROM sent GROUP BY ALL),
running AS (
  SELECT *, sum(amount) OVER (PARTITION BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER,
                              DAYS_INSTALMENT, AMT_INSTALMENT ORDER BY day NULLS FIRST ROWS UNBOUNDED PRECEDING) AS until_day
  FROM by_day),
totals AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
         sum(n)::BIGINT AS payments, coalesce(sum(amount), 0) AS paid,
         min(day) FILTER (WHERE AMT_INSTALMENT - until_day < 0.0005) AS settled_day
  FROM running GROUP BY ALL)
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT, payments, paid,
       CASE WHEN AMT_INSTALMENT - paid < 0.0005 THEN 0 ELSE AMT_INSTALMENT - paid END AS open_amount, settled_day,
       CASE WHEN settled_day IS NOT NULL THEN greatest(settled_day - DAYS_INSTALMENT, 0) END AS days_late
FROM totals
