-- Every feature of the cleaned earlier applications scaled to [0, 1] by its min and max (constant gives 0).
WITH c AS (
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
)
SELECT SK_ID_PREV, SK_ID_CURR,
  CASE WHEN max(NAME_CONTRACT_TYPE) OVER () = min(NAME_CONTRACT_TYPE) OVER () THEN 0.0 ELSE (NAME_CONTRACT_TYPE - min(NAME_CONTRACT_TYPE) OVER ())::DOUBLE / (max(NAME_CONTRACT_TYPE) OVER () - min(NAME_CONTRACT_TYPE) OVER ()) END AS NAME_CONTRACT_TYPE,
  CASE WHEN max(AMT_ANNUITY) OVER () = min(AMT_ANNUITY) OVER () THEN 0.0 ELSE (AMT_ANNUITY - min(AMT_ANNUITY) OVER ())::DOUBLE / (max(AMT_ANNUITY) OVER () - min(AMT_ANNUITY) OVER ()) END AS AMT_ANNUITY,
  CASE WHEN max(AMT_APPLICATION) OVER () = min(AMT_APPLICATION) OVER () THEN 0.0 ELSE (AMT_APPLICATION - min(AMT_APPLICATION) OVER ())::DOUBLE / (max(AMT_APPLICATION) OVER () - min(AMT_APPLICATION) OVER ()) END AS AMT_APPLICATION,
  CASE WHEN max(AMT_CREDIT) OVER () = min(AMT_CREDIT) OVER () THEN 0.0 ELSE (AMT_CREDIT - min(AMT_CREDIT) OVER ())::DOUBLE / (max(AMT_CREDIT) OVER () - min(AMT_CREDIT) OVER ()) END AS AMT_CREDIT,
  CASE WHEN max(AMT_DOWN_PAYMENT) OVER () = min(AMT_DOWN_PAYMENT) OVER () THEN 0.0 ELSE (AMT_DOWN_PAYMENT - min(AMT_DOWN_PAYMENT) OVER ())::DOUBLE / (max(AMT_DOWN_PAYMENT) OVER () - min(AMT_DOWN_PAYMENT) OVER ()) END AS AMT_DOWN_PAYMENT,
  CASE WHEN max(AMT_GOODS_PRICE) OVER () = min(AMT_GOODS_PRICE) OVER () THEN 0.0 ELSE (AMT_GOODS_PRICE - min(AMT_GOODS_PRICE) OVER ())::DOUBLE / (max(AMT_GOODS_PRICE) OVER () - min(AMT_GOODS_PRICE) OVER ()) END AS AMT_GOODS_PRICE,
  CASE WHEN max(WEEKDAY_APPR_PROCESS_START) OVER () = min(WEEKDAY_APPR_PROCESS_START) OVER () THEN 0.0 ELSE (WEEKDAY_APPR_PROCESS_START - min(WEEKDAY_APPR_PROCESS_START) OVER ())::DOUBLE / (max(WEEKDAY_APPR_PROCESS_START) OVER () - min(WEEKDAY_APPR_PROCESS_START) OVER ()) END AS WEEKDAY_APPR_PROCESS_START,
  CASE WHEN max(HOUR_APPR_PROCESS_START) OVER () = min(HOUR_APPR_PROCESS_START) OVER () THEN 0.0 ELSE (HOUR_APPR_PROCESS_START - min(HOUR_APPR_PROCESS_START) OVER ())::DOUBLE / (max(HOUR_APPR_PROCESS_START) OVER () - min(HOUR_APPR_PROCESS_START) OVER ()) END AS HOUR_APPR_PROCESS_START,
  CASE WHEN max(FLAG_LAST_APPL_PER_CONTRACT) OVER () = min(FLAG_LAST_APPL_PER_CONTRACT) OVER () THEN 0.0 ELSE (FLAG_LAST_APPL_PER_CONTRACT - min(FLAG_LAST_APPL_PER_CONTRACT) OVER ())::DOUBLE / (max(FLAG_LAST_APPL_PER_CONTRACT) OVER () - min(FLAG_LAST_APPL_PER_CONTRACT) OVER ()) END AS FLAG_LAST_APPL_PER_CONTRACT,
  CASE WHEN max(NFLAG_LAST_APPL_IN_DAY) OVER () = min(NFLAG_LAST_APPL_IN_DAY) OVER () THEN 0.0 ELSE (NFLAG_LAST_APPL_IN_DAY - min(NFLAG_LAST_APPL_IN_DAY) OVER ())::DOUBLE / (max(NFLAG_LAST_APPL_IN_DAY) OVER () - min(NFLAG_LAST_APPL_IN_DAY) OVER ()) END AS NFLAG_LAST_APPL_IN_DAY,
  CASE WHEN max(RATE_DOWN_PAYMENT) OVER () = min(RATE_DOWN_PAYMENT) OVER () THEN 0.0 ELSE (RATE_DOWN_PAYMENT - min(RATE_DOWN_PAYMENT) OVER ())::DOUBLE / (max(RATE_DOWN_PAYMENT) OVER () - min(RATE_DOWN_PAYMENT) OVER ()) END AS RATE_DOWN_PAYMENT,
  CASE WHEN max(RATE_INTEREST_PRIMARY) OVER () = min(RATE_INTEREST_PRIMARY) OVER () THEN 0.0 ELSE (RATE_INTEREST_PRIMARY - min(RATE_INTEREST_PRIMARY) OVER ())::DOUBLE / (max(RATE_INTEREST_PRIMARY) OVER () - min(RATE_INTEREST_PRIMARY) OVER ()) END AS RATE_INTEREST_PRIMARY,
  CASE WHEN max(RATE_INTEREST_PRIVILEGED) OVER () = min(RATE_INTEREST_PRIVILEGED) OVER () THEN 0.0 ELSE (RATE_INTEREST_PRIVILEGED - min(RATE_INTEREST_PRIVILEGED) OVER ())::DOUBLE / (max(RATE_INTEREST_PRIVILEGED) OVER () - min(RATE_INTEREST_PRIVILEGED) OVER ()) END AS RATE_INTEREST_PRIVILEGED,
  CASE WHEN max(NAME_CASH_LOAN_PURPOSE) OVER () = min(NAME_CASH_LOAN_PURPOSE) OVER () THEN 0.0 ELSE (NAME_CASH_LOAN_PURPOSE - min(NAME_CASH_LOAN_PURPOSE) OVER ())::DOUBLE / (max(NAME_CASH_LOAN_PURPOSE) OVER () - min(NAME_CASH_LOAN_PURPOSE) OVER ()) END AS NAME_CASH_LOAN_PURPOSE,
  CASE WHEN max(NAME_CONTRACT_STATUS) OVER () = min(NAME_CONTRACT_STATUS) OVER () THEN 0.0 ELSE (NAME_CONTRACT_STATUS - min(NAME_CONTRACT_STATUS) OVER ())::DOUBLE / (max(NAME_CONTRACT_STATUS) OVER () - min(NAME_CONTRACT_STATUS) OVER ()) END AS NAME_CONTRACT_STATUS,
  CASE WHEN max(DAYS_DECISION) OVER () = min(DAYS_DECISION) OVER () THEN 0.0 ELSE (DAYS_DECISION - min(DAYS_DECISION) OVER ())::DOUBLE / (max(DAYS_DECISION) OVER () - min(DAYS_DECISION) OVER ()) END AS DAYS_DECISION,
  CASE WHEN max(NAME_PAYMENT_TYPE) OVER () = min(NAME_PAYMENT_TYPE) OVER () THEN 0.0 ELSE (NAME_PAYMENT_TYPE - min(NAME_PAYMENT_TYPE) OVER ())::DOUBLE / (max(NAME_PAYMENT_TYPE) OVER () - min(NAME_PAYMENT_TYPE) OVER ()) END AS NAME_PAYMENT_TYPE,
  CASE WHEN max(CODE_REJECT_REASON) OVER () = min(CODE_REJECT_REASON) OVER () THEN 0.0 ELSE (CODE_REJECT_REASON - min(CODE_REJECT_REASON) OVER ())::DOUBLE / (max(CODE_REJECT_REASON) OVER () - min(CODE_REJECT_REASON) OVER ()) END AS CODE_REJECT_REASON,
  CASE WHEN max(NAME_TYPE_SUITE) OVER () = min(NAME_TYPE_SUITE) OVER () THEN 0.0 ELSE (NAME_TYPE_SUITE - min(NAME_TYPE_SUITE) OVER ())::DOUBLE / (max(NAME_TYPE_SUITE) OVER () - min(NAME_TYPE_SUITE) OVER ()) END AS NAME_TYPE_SUITE,
  CASE WHEN max(NAME_CLIENT_TYPE) OVER () = min(NAME_CLIENT_TYPE) OVER () THEN 0.0 ELSE (NAME_CLIENT_TYPE - min(NAME_CLIENT_TYPE) OVER ())::DOUBLE / (max(NAME_CLIENT_TYPE) OVER () - min(NAME_CLIENT_TYPE) OVER ()) END AS NAME_CLIENT_TYPE,
  CASE WHEN max(NAME_GOODS_CATEGORY) OVER () = min(NAME_GOODS_CATEGORY) OVER () THEN 0.0 ELSE (NAME_GOODS_CATEGORY - min(NAME_GOODS_CATEGORY) OVER ())::DOUBLE / (max(NAME_GOODS_CATEGORY) OVER () - min(NAME_GOODS_CATEGORY) OVER ()) END AS NAME_GOODS_CATEGORY,
  CASE WHEN max(NAME_PORTFOLIO) OVER () = min(NAME_PORTFOLIO) OVER () THEN 0.0 ELSE (NAME_PORTFOLIO - min(NAME_PORTFOLIO) OVER ())::DOUBLE / (max(NAME_PORTFOLIO) OVER () - min(NAME_PORTFOLIO) OVER ()) END AS NAME_PORTFOLIO,
  CASE WHEN max(NAME_PRODUCT_TYPE) OVER () = min(NAME_PRODUCT_TYPE) OVER () THEN 0.0 ELSE (NAME_PRODUCT_TYPE - min(NAME_PRODUCT_TYPE) OVER ())::DOUBLE / (max(NAME_PRODUCT_TYPE) OVER () - min(NAME_PRODUCT_TYPE) OVER ()) END AS NAME_PRODUCT_TYPE,
  CASE WHEN max(CHANNEL_TYPE) OVER () = min(CHANNEL_TYPE) OVER () THEN 0.0 ELSE (CHANNEL_TYPE - min(CHANNEL_TYPE) OVER ())::DOUBLE / (max(CHANNEL_TYPE) OVER () - min(CHANNEL_TYPE) OVER ()) END AS CHANNEL_TYPE,
  CASE WHEN max(SELLERPLACE_AREA) OVER () = min(SELLERPLACE_AREA) OVER () THEN 0.0 ELSE (SELLERPLACE_AREA - min(SELLERPLACE_AREA) OVER ())::DOUBLE / (max(SELLERPLACE_AREA) OVER () - min(SELLERPLACE_AREA) OVER ()) END AS SELLERPLACE_AREA,
  CASE WHEN max(NAME_SELLER_INDUSTRY) OVER () = min(NAME_SELLER_INDUSTRY) OVER () THEN 0.0 ELSE (NAME_SELLER_INDUSTRY - min(NAME_SELLER_INDUSTRY) OVER ())::DOUBLE / (max(NAME_SELLER_INDUSTRY) OVER () - min(NAME_SELLER_INDUSTRY) OVER ()) END AS NAME_SELLER_INDUSTRY,
  CASE WHEN max(CNT_PAYMENT) OVER () = min(CNT_PAYMENT) OVER () THEN 0.0 ELSE (CNT_PAYMENT - min(CNT_PAYMENT) OVER ())::DOUBLE / (max(CNT_PAYMENT) OVER () - min(CNT_PAYMENT) OVER ()) END AS CNT_PAYMENT,
  CASE WHEN max(NAME_YIELD_GROUP) OVER () = min(NAME_YIELD_GROUP) OVER () THEN 0.0 ELSE (NAME_YIELD_GROUP - min(NAME_YIELD_GROUP) OVER ())::DOUBLE / (max(NAME_YIELD_GROUP) OVER () - min(NAME_YIELD_GROUP) OVER ()) END AS NAME_YIELD_GROUP,
  CASE WHEN max(PRODUCT_COMBINATION) OVER () = min(PRODUCT_COMBINATION) OVER () THEN 0.0 ELSE (PRODUCT_COMBINATION - min(PRODUCT_COMBINATION) OVER ())::DOUBLE / (max(PRODUCT_COMBINATION) OVER () - min(PRODUCT_COMBINATION) OVER ()) END AS PRODUCT_COMBINATION,
  CASE WHEN max(DAYS_FIRST_DRAWING) OVER () = min(DAYS_FIRST_DRAWING) OVER () THEN 0.0 ELSE (DAYS_FIRST_DRAWING - min(DAYS_FIRST_DRAWING) OVER ())::DOUBLE / (max(DAYS_FIRST_DRAWING) OVER () - min(DAYS_FIRST_DRAWING) OVER ()) END AS DAYS_FIRST_DRAWING,
  CASE WHEN max(DAYS_FIRST_DUE) OVER () = min(DAYS_FIRST_DUE) OVER () THEN 0.0 ELSE (DAYS_FIRST_DUE - min(DAYS_FIRST_DUE) OVER ())::DOUBLE / (max(DAYS_FIRST_DUE) OVER () - min(DAYS_FIRST_DUE) OVER ()) END AS DAYS_FIRST_DUE,
  CASE WHEN max(DAYS_LAST_DUE_1ST_VERSION) OVER () = min(DAYS_LAST_DUE_1ST_VERSION) OVER () THEN 0.0 ELSE (DAYS_LAST_DUE_1ST_VERSION - min(DAYS_LAST_DUE_1ST_VERSION) OVER ())::DOUBLE / (max(DAYS_LAST_DUE_1ST_VERSION) OVER () - min(DAYS_LAST_DUE_1ST_VERSION) OVER ()) END AS DAYS_LAST_DUE_1ST_VERSION,
  CASE WHEN max(DAYS_LAST_DUE) OVER () = min(DAYS_LAST_DUE) OVER () THEN 0.0 ELSE (DAYS_LAST_DUE - min(DAYS_LAST_DUE) OVER ())::DOUBLE / (max(DAYS_LAST_DUE) OVER () - min(DAYS_LAST_DUE) OVER ()) END AS DAYS_LAST_DUE,
  CASE WHEN max(DAYS_TERMINATION) OVER () = min(DAYS_TERMINATION) OVER () THEN 0.0 ELSE (DAYS_TERMINATION - min(DAYS_TERMINATION) OVER ())::DOUBLE / (max(DAYS_TERMINATION) OVER () - min(DAYS_TERMINATION) OVER ()) END AS DAYS_TERMINATION,
  CASE WHEN max(NFLAG_INSURED_ON_APPROVAL) OVER () = min(NFLAG_INSURED_ON_APPROVAL) OVER () THEN 0.0 ELSE (NFLAG_INSURED_ON_APPROVAL - min(NFLAG_INSURED_ON_APPROVAL) OVER ())::DOUBLE / (max(NFLAG_INSURED_ON_APPROVAL) OVER () - min(NFLAG_INSURED_ON_APPROVAL) OVER ()) END AS NFLAG_INSURED_ON_APPROVAL,
  CASE WHEN max(nulls) OVER () = min(nulls) OVER () THEN 0.0 ELSE (nulls - min(nulls) OVER ())::DOUBLE / (max(nulls) OVER () - min(nulls) OVER ()) END AS nulls,
  CASE WHEN max(AAFlag) OVER () = min(AAFlag) OVER () THEN 0.0 ELSE (AAFlag - min(AAFlag) OVER ())::DOUBLE / (max(AAFlag) OVER () - min(AAFlag) OVER ()) END AS AAFlag,
  CASE WHEN max(ADPFlag) OVER () = min(ADPFlag) OVER () THEN 0.0 ELSE (ADPFlag - min(ADPFlag) OVER ())::DOUBLE / (max(ADPFlag) OVER () - min(ADPFlag) OVER ()) END AS ADPFlag,
  CASE WHEN max(AGPFlag) OVER () = min(AGPFlag) OVER () THEN 0.0 ELSE (AGPFlag - min(AGPFlag) OVER ())::DOUBLE / (max(AGPFlag) OVER () - min(AGPFlag) OVER ()) END AS AGPFlag,
  CASE WHEN max(RIPFlag) OVER () = min(RIPFlag) OVER () THEN 0.0 ELSE (RIPFlag - min(RIPFlag) OVER ())::DOUBLE / (max(RIPFlag) OVER () - min(RIPFlag) OVER ()) END AS RIPFlag,
  CASE WHEN max(DFDFlag) OVER () = min(DFDFlag) OVER () THEN 0.0 ELSE (DFDFlag - min(DFDFlag) OVER ())::DOUBLE / (max(DFDFlag) OVER () - min(DFDFlag) OVER ()) END AS DFDFlag
FROM c
