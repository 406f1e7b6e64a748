-- Both applicant extracts stacked by column name, values as stored; scoring rows get TARGET 2.
SELECT * FROM application_train
UNION ALL BY NAME
SELECT *, CAST(2 AS INT) AS TARGET FROM application_test
