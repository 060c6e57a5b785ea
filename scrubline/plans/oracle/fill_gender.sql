-- Missing gender becomes XNA; present values stay.
SELECT 'application_train' AS table_name, _row_order, coalesce(CODE_GENDER, 'XNA') AS CODE_GENDER FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, _row_order, coalesce(CODE_GENDER, 'XNA') AS CODE_GENDER FROM application_test
