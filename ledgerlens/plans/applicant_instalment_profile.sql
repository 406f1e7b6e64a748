-- Every applicant with its payment statistics; nulls where it has no payment.
WITH applicants AS (
  SELECT SK_ID_CURR, TARGET FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 2 AS TARGET FROM application_test
), features AS (
  WITH r AS ( 
    SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, AMT_INSTALMENT, AMT_PAYMENT, DAYS_ENTRY_PAYMENT, 
           CASE WHEN AMT_INSTALMENT = 0 THEN 
                  CASE WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END 
                ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_PERC, 
           AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF, 
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END::DOUBLE AS DPD, 
           CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END::DOUBLE AS DBD 
    FROM installments_payments 
    WHERE SK_ID_CURR IS NOT NULL 
  ) 
  SELECT SK_ID_CURR, 
         count(DISTINCT NUM_INSTALMENT_VERSION)::BIGINT AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE, 
         max(DPD) AS INSTAL_DPD_MAX, avg(DPD) AS INSTAL_DPD_MEAN, coalesce(sum(DPD), 0) AS INSTAL_DPD_SUM, 
         max(DBD) AS INSTAL_DBD_MAX, avg(DBD) AS INSTAL_DBD_MEAN, coalesce(sum(DBD), 0) AS INSTAL_DBD_SUM, 
         avg(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MEAN, coalesce(sum(PAYMENT_PERC), 0) AS INSTAL_PAYMENT_PERC_SUM, 
         var_samp(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_VAR, 
         avg(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MEAN, coalesce(sum(PAYMENT_DIFF), 0) AS INSTAL_PAYMENT_DIFF_SUM, 
         var_samp(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_VAR, 
         max(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MAX, avg(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MEAN, 
         coalesce(sum(AMT_INSTALMENT), 0) AS INSTAL_AMT_INSTALMENT_SUM, 
         min(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MAX, 
         avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN, coalesce(sum(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM, 
         max(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX, avg(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN, 
         coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM, 
         count(*)::BIGINT AS INSTAL_COUNT 
  FROM r 
  GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR, a.TARGET::INT AS TARGET, f.* EXCLUDE (SK_ID_CURR)
FROM applicants a LEFT JOIN features f ON a.SK_ID_CURR = f.SK_ID_CURR
