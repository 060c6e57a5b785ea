-- 365243 in employment days becomes 0; nulls stay.
SELECT 'application_train' AS table_name, _row_order, CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, _row_order, CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED FROM application_test
