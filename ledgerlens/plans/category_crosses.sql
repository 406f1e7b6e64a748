-- Three crossed categories per applicant (texts joined with no separator).
WITH s AS (
  SELECT SK_ID_CURR, FLAG_OWN_REALTY, NAME_HOUSING_TYPE, CODE_GENDER, OCCUPATION_TYPE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, FLAG_OWN_REALTY, NAME_HOUSING_TYPE, CODE_GENDER, OCCUPATION_TYPE FROM application_test
)
SELECT SK_ID_CURR, FLAG_OWN_REALTY || NAME_HOUSING_TYPE AS HOME_OWNER_TYPE,
       CODE_GENDER || OCCUPATION_TYPE AS OCC_TYPE_GENDER, CODE_GENDER || FLAG_OWN_REALTY AS HOME_OWNER_GENDER
FROM s
