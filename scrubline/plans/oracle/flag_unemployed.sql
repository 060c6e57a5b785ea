-- 1 where raw employment days hold 365243, else 0.
SELECT 'application_train' AS table_name, _row_order, CAST(coalesce(DAYS_EMPLOYED = 365243, false) AS BIGINT) AS FLAG_UNEMPLOYED FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, _row_order, CAST(coalesce(DAYS_EMPLOYED = 365243, false) AS BIGINT) AS FLAG_UNEMPLOYED FROM application_test
