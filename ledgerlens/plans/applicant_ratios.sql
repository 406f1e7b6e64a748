-- Twelve money, household and time ratios per applicant (zero divisor gives +-inf, 0/0 null).
WITH s AS (
  SELECT SK_ID_CURR, AMT_ANNUITY, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_GOODS_PRICE, CNT_CHILDREN, CNT_FAM_MEMBERS, OWN_CAR_AGE, DAYS_BIRTH, DAYS_LAST_PHONE_CHANGE, CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS DE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, AMT_ANNUITY, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_GOODS_PRICE, CNT_CHILDREN, CNT_FAM_MEMBERS, OWN_CAR_AGE, DAYS_BIRTH, DAYS_LAST_PHONE_CHANGE, CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS DE FROM application_test
)
SELECT SK_ID_CURR,
       CASE WHEN (AMT_INCOME_TOTAL) = 0 THEN CASE WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END ELSE (AMT_ANNUITY)::DOUBLE / (AMT_INCOME_TOTAL) END AS annuity_income_percentage,
       CASE WHEN (AMT_ANNUITY) = 0 THEN CASE WHEN (AMT_CREDIT) > 0 THEN 'inf'::DOUBLE WHEN (AMT_CREDIT) < 0 THEN '-inf'::DOUBLE END ELSE (AMT_CREDIT)::DOUBLE / (AMT_ANNUITY) END AS credit_to_annuity_ratio,
       CASE WHEN (AMT_CREDIT) = 0 THEN CASE WHEN (AMT_ANNUITY) > 0 THEN 'inf'::DOUBLE WHEN (AMT_ANNUITY) < 0 THEN '-inf'::DOUBLE END ELSE (AMT_ANNUITY)::DOUBLE / (AMT_CREDIT) END AS payment_rate,
       CASE WHEN (AMT_GOODS_PRICE) = 0 THEN CASE WHEN (AMT_CREDIT) > 0 THEN 'inf'::DOUBLE WHEN (AMT_CREDIT) < 0 THEN '-inf'::DOUBLE END ELSE (AMT_CREDIT)::DOUBLE / (AMT_GOODS_PRICE) END AS credit_to_goods_ratio,
       CASE WHEN (CNT_FAM_MEMBERS) = 0 THEN CASE WHEN (CNT_CHILDREN) > 0 THEN 'inf'::DOUBLE WHEN (CNT_CHILDREN) < 0 THEN '-inf'::DOUBLE END ELSE (CNT_CHILDREN)::DOUBLE / (CNT_FAM_MEMBERS) END AS children_ratio,
       CASE WHEN (1 + CNT_CHILDREN) = 0 THEN CASE WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END ELSE (AMT_INCOME_TOTAL)::DOUBLE / (1 + CNT_CHILDREN) END AS income_per_child,
       CASE WHEN (CNT_FAM_MEMBERS) = 0 THEN CASE WHEN (AMT_INCOME_TOTAL) > 0 THEN 'inf'::DOUBLE WHEN (AMT_INCOME_TOTAL) < 0 THEN '-inf'::DOUBLE END ELSE (AMT_INCOME_TOTAL)::DOUBLE / (CNT_FAM_MEMBERS) END AS income_per_person,
       CASE WHEN (DAYS_BIRTH) = 0 THEN CASE WHEN (OWN_CAR_AGE) > 0 THEN 'inf'::DOUBLE WHEN (OWN_CAR_AGE) < 0 THEN '-inf'::DOUBLE END ELSE (OWN_CAR_AGE)::DOUBLE / (DAYS_BIRTH) END AS car_to_birth_ratio,
       CASE WHEN (DE) = 0 THEN CASE WHEN (OWN_CAR_AGE) > 0 THEN 'inf'::DOUBLE WHEN (OWN_CAR_AGE) < 0 THEN '-inf'::DOUBLE END ELSE (OWN_CAR_AGE)::DOUBLE / (DE) END AS car_to_employ_ratio,
       CASE WHEN (DAYS_BIRTH) = 0 THEN CASE WHEN (DAYS_LAST_PHONE_CHANGE) > 0 THEN 'inf'::DOUBLE WHEN (DAYS_LAST_PHONE_CHANGE) < 0 THEN '-inf'::DOUBLE END ELSE (DAYS_LAST_PHONE_CHANGE)::DOUBLE / (DAYS_BIRTH) END AS phone_to_birth_ratio,
       CASE WHEN (DE) = 0 THEN CASE WHEN (DAYS_LAST_PHONE_CHANGE) > 0 THEN 'inf'::DOUBLE WHEN (DAYS_LAST_PHONE_CHANGE) < 0 THEN '-inf'::DOUBLE END ELSE (DAYS_LAST_PHONE_CHANGE)::DOUBLE / (DE) END AS phone_to_employ_ratio,
       CASE WHEN (DAYS_BIRTH) = 0 THEN CASE WHEN (DE) > 0 THEN 'inf'::DOUBLE WHEN (DE) < 0 THEN '-inf'::DOUBLE END ELSE (DE)::DOUBLE / (DAYS_BIRTH) END AS days_employed_percentage
FROM s
