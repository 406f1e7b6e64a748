-- Labelled applicants without the unknown gender, income type or family status.
SELECT * FROM application_train
WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
  AND NAME_INCOME_TYPE IS DISTINCT FROM 'Maternity leave'
  AND NAME_FAMILY_STATUS IS DISTINCT FROM 'Unknown'
