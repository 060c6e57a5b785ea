-- Rows, sentinel rows and missing employment days per application table.
SELECT 'application_train' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS n_sentinel, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS n_missing FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS n_sentinel, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS n_missing FROM application_test
