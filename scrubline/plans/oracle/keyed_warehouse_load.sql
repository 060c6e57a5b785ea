-- Cleaned rows by what becomes of them: repeats, rows that break their key, and rows that are loaded.
WITH rows_by_key AS (
    SELECT 'application_train' AS table_name, SK_ID_CURR AS key_1, 0 AS key_2, count(*) AS n, count(DISTINCT t) AS n_distinct
    FROM {clean_application_train} t GROUP BY ALL
    UNION ALL
    SELECT 'application_test', SK_ID_CURR, 0, count(*), count(DISTINCT t) FROM {clean_application_test} t GROUP BY ALL
    UNION ALL
    SELECT 'bureau', SK_ID_BUREAU, 0, count(*), count(DISTINCT t) FROM {clean_bureau} t GROUP BY ALL
    UNION ALL
    SELECT 'bureau_balance', SK_ID_BUREAU, MONTHS_BALANCE, count(*), count(DISTINCT t) FROM {clean_bureau_balance} t GROUP BY ALL
)
SELECT table_name,
       CAST(sum(n) AS BIGINT) AS rows_clean,
       CAST(sum(n - n_distinct) AS BIGINT) AS rows_repeated,
       CAST(coalesce(sum(n_distinct) FILTER (n_distinct > 1 OR key_1 IS NULL OR key_2 IS NULL), 0) AS BIGINT) AS rows_quarantined,
       CAST(coalesce(sum(n_distinct) FILTER (n_distinct = 1 AND key_1 IS NOT NULL AND key_2 IS NOT NULL), 0) AS BIGINT) AS rows_loaded
FROM rows_by_key GROUP BY table_name
