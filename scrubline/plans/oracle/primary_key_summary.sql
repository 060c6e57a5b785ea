-- Distinct, repeated and missing keys per raw table.
SELECT 'application_train' AS table_name, sum(n) AS n_rows, count(*) AS n_distinct_keys, count(*) FILTER (WHERE NOT m AND n > 1) AS n_duplicate_keys, coalesce(sum(n) FILTER (WHERE NOT m AND n > 1), 0) AS n_rows_in_duplicates, coalesce(sum(n) FILTER (WHERE m), 0) AS n_missing_key_rows FROM (SELECT count(*) AS n, bool_or(SK_ID_CURR IS NULL) AS m FROM application_train GROUP BY SK_ID_CURR)
UNION ALL
SELECT 'application_test' AS table_name, sum(n) AS n_rows, count(*) AS n_distinct_keys, count(*) FILTER (WHERE NOT m AND n > 1) AS n_duplicate_keys, coalesce(sum(n) FILTER (WHERE NOT m AND n > 1), 0) AS n_rows_in_duplicates, coalesce(sum(n) FILTER (WHERE m), 0) AS n_missing_key_rows FROM (SELECT count(*) AS n, bool_or(SK_ID_CURR IS NULL) AS m FROM application_test GROUP BY SK_ID_CURR)
UNION ALL
SELECT 'bureau' AS table_name, sum(n) AS n_rows, count(*) AS n_distinct_keys, count(*) FILTER (WHERE NOT m AND n > 1) AS n_duplicate_keys, coalesce(sum(n) FILTER (WHERE NOT m AND n > 1), 0) AS n_rows_in_duplicates, coalesce(sum(n) FILTER (WHERE m), 0) AS n_missing_key_rows FROM (SELECT count(*) AS n, bool_or(SK_ID_BUREAU IS NULL) AS m FROM bureau GROUP BY SK_ID_BUREAU)
UNION ALL
SELECT 'bureau_balance' AS table_name, sum(n) AS n_rows, count(*) AS n_distinct_keys, count(*) FILTER (WHERE NOT m AND n > 1) AS n_duplicate_keys, coalesce(sum(n) FILTER (WHERE NOT m AND n > 1), 0) AS n_rows_in_duplicates, coalesce(sum(n) FILTER (WHERE m), 0) AS n_missing_key_rows FROM (SELECT count(*) AS n, bool_or(SK_ID_BUREAU IS NULL OR MONTHS_BALANCE IS NULL) AS m FROM bureau_balance GROUP BY SK_ID_BUREAU, MONTHS_BALANCE)
