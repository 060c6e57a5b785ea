-- Repeated or missing primary keys in the raw tables.
SELECT 'application_train' AS table_name, SK_ID_CURR AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_CURR IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM application_train GROUP BY SK_ID_CURR HAVING SK_ID_CURR IS NULL OR count(*) > 1
UNION ALL
SELECT 'application_test' AS table_name, SK_ID_CURR AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_CURR IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM application_test GROUP BY SK_ID_CURR HAVING SK_ID_CURR IS NULL OR count(*) > 1
UNION ALL
SELECT 'bureau' AS table_name, SK_ID_BUREAU AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_BUREAU IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM bureau GROUP BY SK_ID_BUREAU HAVING SK_ID_BUREAU IS NULL OR count(*) > 1
UNION ALL
SELECT 'bureau_balance' AS table_name, SK_ID_BUREAU AS key_1, MONTHS_BALANCE AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_BUREAU IS NULL OR MONTHS_BALANCE IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM bureau_balance GROUP BY SK_ID_BUREAU, MONTHS_BALANCE HAVING SK_ID_BUREAU IS NULL OR MONTHS_BALANCE IS NULL OR count(*) > 1
