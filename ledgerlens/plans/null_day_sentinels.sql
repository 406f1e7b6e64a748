-- The five day columns of earlier applications with the 365243 placeholder nulled.
SELECT SK_ID_PREV,
       CASE WHEN DAYS_FIRST_DRAWING <> 365243 THEN DAYS_FIRST_DRAWING END AS DAYS_FIRST_DRAWING,
       CASE WHEN DAYS_FIRST_DUE <> 365243 THEN DAYS_FIRST_DUE END AS DAYS_FIRST_DUE,
       CASE WHEN DAYS_LAST_DUE_1ST_VERSION <> 365243 THEN DAYS_LAST_DUE_1ST_VERSION END AS DAYS_LAST_DUE_1ST_VERSION,
       CASE WHEN DAYS_LAST_DUE <> 365243 THEN DAYS_LAST_DUE END AS DAYS_LAST_DUE,
       CASE WHEN DAYS_TERMINATION <> 365243 THEN DAYS_TERMINATION END AS DAYS_TERMINATION
FROM previous_application
