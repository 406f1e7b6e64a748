-- Exact single-column AUC by the rank-sum (Mann-Whitney) formula, tied values sharing their mean rank.
WITH long AS (
  SELECT feature, CAST(value AS DOUBLE) AS value, TARGET
  FROM (SELECT TARGET, CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS REGION_POPULATION_RELATIVE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL, CAST(FLAG_EMP_PHONE AS DOUBLE) AS FLAG_EMP_PHONE, CAST(FLAG_WORK_PHONE AS DOUBLE) AS FLAG_WORK_PHONE, CAST(FLAG_PHONE AS DOUBLE) AS FLAG_PHONE, CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS REG_CITY_NOT_WORK_CITY, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS FLAG_DOCUMENT_2, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(FLAG_DOCUMENT_4 AS DOUBLE) AS FLAG_DOCUMENT_4, CAST(FLAG_DOCUMENT_5 AS DOUBLE) AS FLAG_DOCUMENT_5, CAST(FLAG_DOCUMENT_6 AS DOUBLE) AS FLAG_DOCUMENT_6, CAST(FLAG_DOCUMENT_7 AS DOUBLE) AS FLAG_DOCUMENT_7, CAST(FLAG_DOCUMENT_8 AS DOUBLE) AS FLAG_DOCUMENT_8, CAST(FLAG_DOCUMENT_9 AS DOUBLE) AS FLAG_DOCUMENT_9, CAST(FLAG_DOCUMENT_10 AS DOUBLE) AS FLAG_DOCUMENT_10, CAST(FLAG_DOCUMENT_11 AS DOUBLE) AS FLAG_DOCUMENT_11, CAST(FLAG_DOCUMENT_12 AS DOUBLE) AS FLAG_DOCUMENT_12, CAST(FLAG_DOCUMENT_13 AS DOUBLE) AS FLAG_DOCUMENT_13, CAST(FLAG_DOCUMENT_14 AS DOUBLE) AS FLAG_DOCUMENT_14, CAST(FLAG_DOCUMENT_15 AS DOUBLE) AS FLAG_DOCUMENT_15, CAST(FLAG_DOCUMENT_16 AS DOUBLE) AS FLAG_DOCUMENT_16, CAST(FLAG_DOCUMENT_17 AS DOUBLE) AS FLAG_DOCUMENT_17, CAST(FLAG_DOCUMENT_18 AS DOUBLE) AS FLAG_DOCUMENT_18, CAST(FLAG_DOCUMENT_19 AS DOUBLE) AS FLAG_DOCUMENT_19, CAST(FLAG_DOCUMENT_20 AS DOUBLE) AS FLAG_DOCUMENT_20, CAST(FLAG_DOCUMENT_21 AS DOUBLE) AS FLAG_DOCUMENT_21, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train)
  UNPIVOT (value FOR feature IN (
    CNT_CHILDREN,
    AMT_INCOME_TOTAL,
    AMT_CREDIT,
    AMT_ANNUITY,
    AMT_GOODS_PRICE,
    REGION_POPULATION_RELATIVE,
    DAYS_BIRTH,
    DAYS_EMPLOYED,
    DAYS_REGISTRATION,
    DAYS_ID_PUBLISH,
    OWN_CAR_AGE,
    FLAG_MOBIL,
    FLAG_EMP_PHONE,
    FLAG_WORK_PHONE,
    FLAG_PHONE,
    FLAG_EMAIL,
    CNT_FAM_MEMBERS,
    REGION_RATING_CLIENT,
    HOUR_APPR_PROCESS_START,
    REG_CITY_NOT_WORK_CITY,
    EXT_SOURCE_1,
    EXT_SOURCE_2,
    EXT_SOURCE_3,
    DAYS_LAST_PHONE_CHANGE,
    FLAG_DOCUMENT_2,
    FLAG_DOCUMENT_3,
    FLAG_DOCUMENT_4,
    FLAG_DOCUMENT_5,
    FLAG_DOCUMENT_6,
    FLAG_DOCUMENT_7,
    FLAG_DOCUMENT_8,
    FLAG_DOCUMENT_9,
    FLAG_DOCUMENT_10,
    FLAG_DOCUMENT_11,
    FLAG_DOCUMENT_12,
    FLAG_DOCUMENT_13,
    FLAG_DOCUMENT_14,
    FLAG_DOCUMENT_15,
    FLAG_DOCUMENT_16,
    FLAG_DOCUMENT_17,
    FLAG_DOCUMENT_18,
    FLAG_DOCUMENT_19,
    FLAG_DOCUMENT_20,
    FLAG_DOCUMENT_21,
    AMT_REQ_CREDIT_BUREAU_YEAR))
),
grouped AS (
  SELECT feature, value, count(*) AS n, count_if(TARGET = 1) AS pos FROM long GROUP BY feature, value
),
ranked AS (
  SELECT feature, value, n, pos,
         coalesce(sum(n) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           + (n + 1) / 2.0 AS mean_rank
  FROM grouped
),
totals AS (
  SELECT feature, sum(n) AS rows_used, sum(pos) AS positives, sum(pos * mean_rank) AS rank_sum FROM ranked GROUP BY feature
)
SELECT f.feature, CAST(coalesce(rows_used, 0) AS BIGINT) AS rows_used, CAST(coalesce(positives, 0) AS BIGINT) AS positives,
       CASE WHEN positives > 0 AND positives < rows_used
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * (rows_used - positives)) END AS auc
FROM (VALUES ('CNT_CHILDREN'), ('AMT_INCOME_TOTAL'), ('AMT_CREDIT'), ('AMT_ANNUITY'), ('AMT_GOODS_PRICE'), ('REGION_POPULATION_RELATIVE'), ('DAYS_BIRTH'), ('DAYS_EMPLOYED'), ('DAYS_REGISTRATION'), ('DAYS_ID_PUBLISH'), ('OWN_CAR_AGE'), ('FLAG_MOBIL'), ('FLAG_EMP_PHONE'), ('FLAG_WORK_PHONE'), ('FLAG_PHONE'), ('FLAG_EMAIL'), ('CNT_FAM_MEMBERS'), ('REGION_RATING_CLIENT'), ('HOUR_APPR_PROCESS_START'), ('REG_CITY_NOT_WORK_CITY'), ('EXT_SOURCE_1'), ('EXT_SOURCE_2'), ('EXT_SOURCE_3'), ('DAYS_LAST_PHONE_CHANGE'), ('FLAG_DOCUMENT_2'), ('FLAG_DOCUMENT_3'), ('FLAG_DOCUMENT_4'), ('FLAG_DOCUMENT_5'), ('FLAG_DOCUMENT_6'), ('FLAG_DOCUMENT_7'), ('FLAG_DOCUMENT_8'), ('FLAG_DOCUMENT_9'), ('FLAG_DOCUMENT_10'), ('FLAG_DOCUMENT_11'), ('FLAG_DOCUMENT_12'), ('FLAG_DOCUMENT_13'), ('FLAG_DOCUMENT_14'), ('FLAG_DOCUMENT_15'), ('FLAG_DOCUMENT_16'), ('FLAG_DOCUMENT_17'), ('FLAG_DOCUMENT_18'), ('FLAG_DOCUMENT_19'), ('FLAG_DOCUMENT_20'), ('FLAG_DOCUMENT_21'), ('AMT_REQ_CREDIT_BUREAU_YEAR')) f(feature) LEFT JOIN totals USING (feature)
