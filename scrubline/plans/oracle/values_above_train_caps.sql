-- Raw amounts strictly above the training caps, per table and column.
WITH caps AS (
    SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS cap_income,
           quantile_cont(AMT_CREDIT, 0.99) AS cap_credit,
           quantile_cont(AMT_ANNUITY, 0.99) AS cap_annuity
    FROM application_train
)
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, cap_income AS cap, count(AMT_INCOME_TOTAL) AS n_present, count(*) FILTER (WHERE AMT_INCOME_TOTAL > cap_income) AS n_above FROM application_train, caps GROUP BY cap_income
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, cap_credit AS cap, count(AMT_CREDIT) AS n_present, count(*) FILTER (WHERE AMT_CREDIT > cap_credit) AS n_above FROM application_train, caps GROUP BY cap_credit
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, cap_annuity AS cap, count(AMT_ANNUITY) AS n_present, count(*) FILTER (WHERE AMT_ANNUITY > cap_annuity) AS n_above FROM application_train, caps GROUP BY cap_annuity
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, cap_income AS cap, count(AMT_INCOME_TOTAL) AS n_present, count(*) FILTER (WHERE AMT_INCOME_TOTAL > cap_income) AS n_above FROM application_test, caps GROUP BY cap_income
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, cap_credit AS cap, count(AMT_CREDIT) AS n_present, count(*) FILTER (WHERE AMT_CREDIT > cap_credit) AS n_above FROM application_test, caps GROUP BY cap_credit
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, cap_annuity AS cap, count(AMT_ANNUITY) AS n_present, count(*) FILTER (WHERE AMT_ANNUITY > cap_annuity) AS n_above FROM application_test, caps GROUP BY cap_annuity
