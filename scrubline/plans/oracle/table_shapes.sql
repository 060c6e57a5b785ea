-- Rows and data columns of the four raw tables.
SELECT 'application_train' AS table_name, count(*) AS n_rows, 46 AS n_cols FROM application_train
UNION ALL SELECT 'application_test', count(*), 45 FROM application_test
UNION ALL SELECT 'bureau', count(*), 17 FROM bureau
UNION ALL SELECT 'bureau_balance', count(*), 3 FROM bureau_balance
