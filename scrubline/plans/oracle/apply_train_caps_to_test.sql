-- Raw test amounts capped at caps fitted on raw training rows.
WITH caps AS (
    SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS cap_income,
           quantile_cont(AMT_CREDIT, 0.99) AS cap_credit,
           quantile_cont(AMT_ANNUITY, 0.99) AS cap_annuity
    FROM application_train
)
SELECT _row_order,
       CASE WHEN AMT_INCOME_TOTAL > cap_income THEN cap_income ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
       CASE WHEN AMT_CREDIT > cap_credit THEN cap_credit ELSE AMT_CREDIT END AS AMT_CREDIT,
       CASE WHEN AMT_ANNUITY > cap_annuity THEN cap_annuity ELSE AMT_ANNUITY END AS AMT_ANNUITY
FROM application_test, caps
