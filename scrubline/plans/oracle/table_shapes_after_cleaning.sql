-- Rows and columns of the four cleaned tables.
SELECT 'application_train' AS table_name, count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) AS n_rows, 47 AS n_cols FROM application_train
UNION ALL SELECT 'application_test', count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END), 46 FROM application_test
UNION ALL SELECT 'bureau', count(*), 17 FROM bureau
UNION ALL SELECT 'bureau_balance', count(*), 3 FROM bureau_balance
