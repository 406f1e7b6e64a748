-- Labelled applicants and their default rate per text column and value (null is its own value).
WITH l AS (
  SELECT * FROM (SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE FROM application_train) UNPIVOT INCLUDE NULLS (value FOR column_name IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE))
)
SELECT column_name, value, count(*)::BIGINT AS applicants, sum((TARGET = 1)::INT)::BIGINT AS defaults,
       sum((TARGET = 1)::INT) / count(*) AS default_rate
FROM l GROUP BY column_name, value
