-- Labelled and scoring applicants stacked by column name; scoring rows get TARGET 2.
SELECT * FROM application_train
UNION ALL BY NAME
SELECT *, 2::INT AS TARGET FROM application_test
