-- Earlier applications made null-free: null count, five missing flags, fills, then text coded by sorted position.
WITH f AS (
  SELECT
    (coalesce(SK_ID_PREV, 0))::BIGINT AS SK_ID_PREV,
    (coalesce(SK_ID_CURR, 0))::BIGINT AS SK_ID_CURR,
    (coalesce(NAME_CONTRACT_TYPE, '0'))::VARCHAR AS NAME_CONTRACT_TYPE,
    (coalesce(AMT_ANNUITY, 0))::DOUBLE AS AMT_ANNUITY,
    (coalesce(AMT_APPLICATION, 0))::DOUBLE AS AMT_APPLICATION,
    (coalesce(coalesce(AMT_CREDIT, AMT_APPLICATION), 0))::DOUBLE AS AMT_CREDIT,
    (coalesce(AMT_DOWN_PAYMENT, 0))::DOUBLE AS AMT_DOWN_PAYMENT,
    (coalesce(AMT_GOODS_PRICE, 0))::DOUBLE AS AMT_GOODS_PRICE,
    (coalesce(WEEKDAY_APPR_PROCESS_START, '0'))::VARCHAR AS WEEKDAY_APPR_PROCESS_START,
    (coalesce(HOUR_APPR_PROCESS_START, 0))::INT AS HOUR_APPR_PROCESS_START,
    (coalesce(FLAG_LAST_APPL_PER_CONTRACT, '0'))::VARCHAR AS FLAG_LAST_APPL_PER_CONTRACT,
    (coalesce(NFLAG_LAST_APPL_IN_DAY, 0))::INT AS NFLAG_LAST_APPL_IN_DAY,
    (coalesce(coalesce(RATE_DOWN_PAYMENT, 2), 0))::DOUBLE AS RATE_DOWN_PAYMENT,
    (coalesce(coalesce(RATE_INTEREST_PRIMARY, 2), 0))::DOUBLE AS RATE_INTEREST_PRIMARY,
    (coalesce(coalesce(RATE_INTEREST_PRIVILEGED, 2), 0))::DOUBLE AS RATE_INTEREST_PRIVILEGED,
    (coalesce(NAME_CASH_LOAN_PURPOSE, '0'))::VARCHAR AS NAME_CASH_LOAN_PURPOSE,
    (coalesce(NAME_CONTRACT_STATUS, '0'))::VARCHAR AS NAME_CONTRACT_STATUS,
    (coalesce(DAYS_DECISION, 0))::INT AS DAYS_DECISION,
    (coalesce(NAME_PAYMENT_TYPE, '0'))::VARCHAR AS NAME_PAYMENT_TYPE,
    (coalesce(CODE_REJECT_REASON, '0'))::VARCHAR AS CODE_REJECT_REASON,
    (coalesce(coalesce(NAME_TYPE_SUITE, 'XXX'), '0'))::VARCHAR AS NAME_TYPE_SUITE,
    (coalesce(NAME_CLIENT_TYPE, '0'))::VARCHAR AS NAME_CLIENT_TYPE,
    (coalesce(NAME_GOODS_CATEGORY, '0'))::VARCHAR AS NAME_GOODS_CATEGORY,
    (coalesce(NAME_PORTFOLIO, '0'))::VARCHAR AS NAME_PORTFOLIO,
    (coalesce(NAME_PRODUCT_TYPE, '0'))::VARCHAR AS NAME_PRODUCT_TYPE,
    (coalesce(CHANNEL_TYPE, '0'))::VARCHAR AS CHANNEL_TYPE,
    (coalesce(SELLERPLACE_AREA, 0))::BIGINT AS SELLERPLACE_AREA,
    (coalesce(NAME_SELLER_INDUSTRY, '0'))::VARCHAR AS NAME_SELLER_INDUSTRY,
    (coalesce(CNT_PAYMENT, 0))::DOUBLE AS CNT_PAYMENT,
    (coalesce(NAME_YIELD_GROUP, '0'))::VARCHAR AS NAME_YIELD_GROUP,
    (coalesce(coalesce(PRODUCT_COMBINATION, 'XXX'), '0'))::VARCHAR AS PRODUCT_COMBINATION,
    (coalesce(DAYS_FIRST_DRAWING, 0))::DOUBLE AS DAYS_FIRST_DRAWING,
    (coalesce(DAYS_FIRST_DUE, 0))::DOUBLE AS DAYS_FIRST_DUE,
    (coalesce(DAYS_LAST_DUE_1ST_VERSION, 0))::DOUBLE AS DAYS_LAST_DUE_1ST_VERSION,
    (coalesce(DAYS_LAST_DUE, 0))::DOUBLE AS DAYS_LAST_DUE,
    (coalesce(DAYS_TERMINATION, 0))::DOUBLE AS DAYS_TERMINATION,
    (coalesce(coalesce(NFLAG_INSURED_ON_APPROVAL, 5), 0))::DOUBLE AS NFLAG_INSURED_ON_APPROVAL,
    ((SK_ID_PREV IS NULL)::INT + (SK_ID_CURR IS NULL)::INT + (NAME_CONTRACT_TYPE IS NULL)::INT + (AMT_ANNUITY IS NULL)::INT + (AMT_APPLICATION IS NULL)::INT + (AMT_CREDIT IS NULL)::INT + (AMT_DOWN_PAYMENT IS NULL)::INT + (AMT_GOODS_PRICE IS NULL)::INT + (WEEKDAY_APPR_PROCESS_START IS NULL)::INT + (HOUR_APPR_PROCESS_START IS NULL)::INT + (FLAG_LAST_APPL_PER_CONTRACT IS NULL)::INT + (NFLAG_LAST_APPL_IN_DAY IS NULL)::INT + (RATE_DOWN_PAYMENT IS NULL)::INT + (RATE_INTEREST_PRIMARY IS NULL)::INT + (RATE_INTEREST_PRIVILEGED IS NULL)::INT + (NAME_CASH_LOAN_PURPOSE IS NULL)::INT + (NAME_CONTRACT_STATUS IS NULL)::INT + (DAYS_DECISION IS NULL)::INT + (NAME_PAYMENT_TYPE IS NULL)::INT + (CODE_REJECT_REASON IS NULL)::INT + (NAME_TYPE_SUITE IS NULL)::INT + (NAME_CLIENT_TYPE IS NULL)::INT + (NAME_GOODS_CATEGORY IS NULL)::INT + (NAME_PORTFOLIO IS NULL)::INT + (NAME_PRODUCT_TYPE IS NULL)::INT + (CHANNEL_TYPE IS NULL)::INT + (SELLERPLACE_AREA IS NULL)::INT + (NAME_SELLER_INDUSTRY IS NULL)::INT + (CNT_PAYMENT IS NULL)::INT + (NAME_YIELD_GROUP IS NULL)::INT + (PRODUCT_COMBINATION IS NULL)::INT + (DAYS_FIRST_DRAWING IS NULL)::INT + (DAYS_FIRST_DUE IS NULL)::INT + (DAYS_LAST_DUE_1ST_VERSION IS NULL)::INT + (DAYS_LAST_DUE IS NULL)::INT + (DAYS_TERMINATION IS NULL)::INT + (NFLAG_INSURED_ON_APPROVAL IS NULL)::INT)::INT AS nulls,
    (AMT_ANNUITY IS NULL)::INT AS AAFlag,
    (AMT_DOWN_PAYMENT IS NULL)::INT AS ADPFlag,
    (AMT_GOODS_PRICE IS NULL)::INT AS AGPFlag,
    (RATE_INTEREST_PRIMARY IS NULL)::INT AS RIPFlag,
    (DAYS_FIRST_DRAWING IS NULL)::INT AS DFDFlag
  FROM previous_application
  WHERE SK_ID_CURR IS NOT NULL
)
SELECT
  SK_ID_PREV,
  SK_ID_CURR,
  (dense_rank() OVER (ORDER BY NAME_CONTRACT_TYPE) - 1)::INT AS NAME_CONTRACT_TYPE,
  AMT_ANNUITY,
  AMT_APPLICATION,
  AMT_CREDIT,
  AMT_DOWN_PAYMENT,
  AMT_GOODS_PRICE,
  (dense_rank() OVER (ORDER BY WEEKDAY_APPR_PROCESS_START) - 1)::INT AS WEEKDAY_APPR_PROCESS_START,
  HOUR_APPR_PROCESS_START,
  (dense_rank() OVER (ORDER BY FLAG_LAST_APPL_PER_CONTRACT) - 1)::INT AS FLAG_LAST_APPL_PER_CONTRACT,
  NFLAG_LAST_APPL_IN_DAY,
  RATE_DOWN_PAYMENT,
  RATE_INTEREST_PRIMARY,
  RATE_INTEREST_PRIVILEGED,
  (dense_rank() OVER (ORDER BY NAME_CASH_LOAN_PURPOSE) - 1)::INT AS NAME_CASH_LOAN_PURPOSE,
  (dense_rank() OVER (ORDER BY NAME_CONTRACT_STATUS) - 1)::INT AS NAME_CONTRACT_STATUS,
  DAYS_DECISION,
  (dense_rank() OVER (ORDER BY NAME_PAYMENT_TYPE) - 1)::INT AS NAME_PAYMENT_TYPE,
  (dense_rank() OVER (ORDER BY CODE_REJECT_REASON) - 1)::INT AS CODE_REJECT_REASON,
  (dense_rank() OVER (ORDER BY NAME_TYPE_SUITE) - 1)::INT AS NAME_TYPE_SUITE,
  (dense_rank() OVER (ORDER BY NAME_CLIENT_TYPE) - 1)::INT AS NAME_CLIENT_TYPE,
  (dense_rank() OVER (ORDER BY NAME_GOODS_CATEGORY) - 1)::INT AS NAME_GOODS_CATEGORY,
  (dense_rank() OVER (ORDER BY NAME_PORTFOLIO) - 1)::INT AS NAME_PORTFOLIO,
  (dense_rank() OVER (ORDER BY NAME_PRODUCT_TYPE) - 1)::INT AS NAME_PRODUCT_TYPE,
  (dense_rank() OVER (ORDER BY CHANNEL_TYPE) - 1)::INT AS CHANNEL_TYPE,
  SELLERPLACE_AREA,
  (dense_rank() OVER (ORDER BY NAME_SELLER_INDUSTRY) - 1)::INT AS NAME_SELLER_INDUSTRY,
  CNT_PAYMENT,
  (dense_rank() OVER (ORDER BY NAME_YIELD_GROUP) - 1)::INT AS NAME_YIELD_GROUP,
  (dense_rank() OVER (ORDER BY PRODUCT_COMBINATION) - 1)::INT AS PRODUCT_COMBINATION,
  DAYS_FIRST_DRAWING,
  DAYS_FIRST_DUE,
  DAYS_LAST_DUE_1ST_VERSION,
  DAYS_LAST_DUE,
  DAYS_TERMINATION,
  NFLAG_INSURED_ON_APPROVAL,
  nulls,
  AAFlag,
  ADPFlag,
  AGPFlag,
  RIPFlag,
  DFDFlag
FROM f
