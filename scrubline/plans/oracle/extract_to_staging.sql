-- Rows and columns (row order included) copied into the raw zone.
SELECT 'application_train' AS table_name, count(*) AS n_rows, 47 AS n_cols FROM application_train
UNION ALL SELECT 'application_test', count(*), 46 FROM application_test
UNION ALL SELECT 'bureau', count(*), 17 FROM bureau
UNION ALL SELECT 'bureau_balance', count(*), 3 FROM bureau_balance
