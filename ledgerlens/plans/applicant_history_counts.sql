-- Rows per applicant in each history table; null where the table has none for it.
WITH a AS (
  SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test
),
bu AS (SELECT SK_ID_CURR, count(*)::BIGINT AS n FROM bureau GROUP BY 1),
pr AS (SELECT SK_ID_CURR, count(*)::BIGINT AS n FROM previous_application GROUP BY 1),
po AS (SELECT SK_ID_CURR, count(*)::BIGINT AS n FROM pos_cash_balance GROUP BY 1),
ins AS (SELECT SK_ID_CURR, count(*)::BIGINT AS n FROM installments_payments GROUP BY 1),
cc AS (SELECT SK_ID_CURR, count(*)::BIGINT AS n FROM credit_card_balance GROUP BY 1)
SELECT a.SK_ID_CURR, bu.n AS BURO_COUNT, pr.n AS PREV_COUNT, po.n AS POS_COUNT,
       ins.n AS INSTAL_COUNT, cc.n AS CC_COUNT
FROM a
LEFT JOIN bu ON bu.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN pr ON pr.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN po ON po.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN ins ON ins.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN cc ON cc.SK_ID_CURR = a.SK_ID_CURR
