-- Earliest row per applicant id (null ids form one group).
SELECT table_name, _row_order, SK_ID_CURR FROM (
    SELECT 'application_train' AS table_name, _row_order, SK_ID_CURR FROM application_train
    QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY _row_order) = 1
    UNION ALL
    SELECT 'application_test', _row_order, SK_ID_CURR FROM application_test
    QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY _row_order) = 1
)
