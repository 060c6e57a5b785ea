-- 10,000-row batches of loading each cleaned table.
SELECT 'application_train' AS table_name, b AS batch_no, nb AS n_batches, least(b * 10000, n) - (b - 1) * 10000 AS batch_rows, least(b * 10000, n) AS rows_so_far, n AS total_rows FROM (SELECT n, CAST(ceil(n / 10000.0) AS BIGINT) AS nb FROM (SELECT count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) AS n FROM application_train)), range(1, nb + 1) r(b)
UNION ALL
SELECT 'application_test' AS table_name, b AS batch_no, nb AS n_batches, least(b * 10000, n) - (b - 1) * 10000 AS batch_rows, least(b * 10000, n) AS rows_so_far, n AS total_rows FROM (SELECT n, CAST(ceil(n / 10000.0) AS BIGINT) AS nb FROM (SELECT count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) AS n FROM application_test)), range(1, nb + 1) r(b)
UNION ALL
SELECT 'bureau' AS table_name, b AS batch_no, nb AS n_batches, least(b * 10000, n) - (b - 1) * 10000 AS batch_rows, least(b * 10000, n) AS rows_so_far, n AS total_rows FROM (SELECT n, CAST(ceil(n / 10000.0) AS BIGINT) AS nb FROM (SELECT count(*) AS n FROM bureau)), range(1, nb + 1) r(b)
UNION ALL
SELECT 'bureau_balance' AS table_name, b AS batch_no, nb AS n_batches, least(b * 10000, n) - (b - 1) * 10000 AS batch_rows, least(b * 10000, n) AS rows_so_far, n AS total_rows FROM (SELECT n, CAST(ceil(n / 10000.0) AS BIGINT) AS nb FROM (SELECT count(*) AS n FROM bureau_balance)), range(1, nb + 1) r(b)
