-- Pairs of columns of different tables that share a value; numbers compare by value.
WITH entries AS (
    SELECT 'application_train' AS tab, 'number' AS kind, column_name, (value + 0)::VARCHAR AS value FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, WEEKDAY_APPR_PROCESS_START, OCCUPATION_TYPE, ORGANIZATION_TYPE, _row_order))::DOUBLE FROM application_train) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'application_train', 'text', column_name, value FROM (
        UNPIVOT (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, WEEKDAY_APPR_PROCESS_START, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_train) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'application_test' AS tab, 'number' AS kind, column_name, (value + 0)::VARCHAR AS value FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, WEEKDAY_APPR_PROCESS_START, OCCUPATION_TYPE, ORGANIZATION_TYPE, _row_order))::DOUBLE FROM application_test) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'application_test', 'text', column_name, value FROM (
        UNPIVOT (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, WEEKDAY_APPR_PROCESS_START, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_test) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'bureau' AS tab, 'number' AS kind, column_name, (value + 0)::VARCHAR AS value FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE))::DOUBLE FROM bureau) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'bureau', 'text', column_name, value FROM (
        UNPIVOT (SELECT CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE FROM bureau) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'bureau_balance' AS tab, 'number' AS kind, column_name, (value + 0)::VARCHAR AS value FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (STATUS))::DOUBLE FROM bureau_balance) ON * INTO NAME column_name VALUE value)
    UNION ALL SELECT 'bureau_balance', 'text', column_name, value FROM (
        UNPIVOT (SELECT STATUS FROM bureau_balance) ON * INTO NAME column_name VALUE value)
),
counts AS (SELECT tab, kind, column_name, value, count(*) AS n FROM entries GROUP BY ALL),
sizes AS (SELECT tab, kind, column_name, count(*) AS n_values, sum(n) AS n_rows FROM counts GROUP BY ALL),
shared AS (
    SELECT a.tab AS child_table, a.column_name AS child_column, b.tab AS parent_table, b.column_name AS parent_column, count(*) AS shared_values
    FROM counts a JOIN counts b ON a.kind = b.kind AND a.value = b.value AND a.tab <> b.tab
    GROUP BY ALL
)
SELECT child_table, child_column, parent_table, parent_column, c.n_values AS child_values, shared_values,
       shared_values / c.n_values AS coverage, p.n_values / p.n_rows AS parent_uniqueness
FROM shared
JOIN sizes c ON c.tab = child_table AND c.column_name = child_column
JOIN sizes p ON p.tab = parent_table AND p.column_name = parent_column
