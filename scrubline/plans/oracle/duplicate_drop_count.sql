-- Rows removed by deduplication on applicant id (null counted as one value).
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_dropped FROM (
    SELECT 'application_train' AS table_name, count(*) AS rows_before,
           count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) AS rows_after
    FROM application_train
    UNION ALL
    SELECT 'application_test', count(*),
           count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END)
    FROM application_test
)
