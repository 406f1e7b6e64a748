-- Per applicant and credit state Active or Closed: credit count, summed and mean debt.
WITH pairs AS (
  SELECT SK_ID_CURR, unnest(['Active', 'Closed']) AS segment
  FROM (SELECT DISTINCT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL)
)
SELECT p.SK_ID_CURR, p.segment,
       count(b.SK_ID_BUREAU)::BIGINT AS credits,
       CASE WHEN count(b.SK_ID_BUREAU) > 0 THEN coalesce(sum(b.AMT_CREDIT_SUM_DEBT), 0) END::DOUBLE AS debt_sum,
       avg(b.AMT_CREDIT_SUM_DEBT) AS debt_mean
FROM pairs p
LEFT JOIN bureau b ON b.SK_ID_CURR = p.SK_ID_CURR AND b.CREDIT_ACTIVE = p.segment
GROUP BY p.SK_ID_CURR, p.segment
