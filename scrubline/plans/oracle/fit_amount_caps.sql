-- 99th percentiles of the amount columns on raw training rows.
WITH caps AS (
    SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS cap_income,
           quantile_cont(AMT_CREDIT, 0.99) AS cap_credit,
           quantile_cont(AMT_ANNUITY, 0.99) AS cap_annuity
    FROM application_train
)
SELECT column_name, cap FROM (
    SELECT 'AMT_INCOME_TOTAL' AS column_name, cap_income AS cap FROM caps
    UNION ALL SELECT 'AMT_CREDIT', cap_credit FROM caps
    UNION ALL SELECT 'AMT_ANNUITY', cap_annuity FROM caps
) WHERE cap IS NOT NULL
