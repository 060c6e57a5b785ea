-- Per training applicant: credits as last reported and their distinct balance months.
WITH credits AS (
    SELECT * FROM bureau WHERE SK_ID_BUREAU IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY SK_ID_BUREAU
        ORDER BY DAYS_CREDIT_UPDATE DESC NULLS LAST, SK_ID_CURR DESC NULLS LAST, CREDIT_ACTIVE DESC NULLS LAST,
                 AMT_CREDIT_SUM DESC NULLS LAST, AMT_CREDIT_SUM_DEBT DESC NULLS LAST, CREDIT_DAY_OVERDUE DESC NULLS LAST
    ) = 1
),
months AS (
    SELECT SK_ID_BUREAU, count(DISTINCT MONTHS_BALANCE) AS months,
           count(DISTINCT CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN MONTHS_BALANCE END) AS late_months
    FROM bureau_balance GROUP BY SK_ID_BUREAU
)
SELECT a.SK_ID_CURR,
       count(c.SK_ID_BUREAU) AS n_credits,
       count(*) FILTER (WHERE c.CREDIT_ACTIVE = 'Active') AS n_active,
       coalesce(sum(c.AMT_CREDIT_SUM), 0.0) AS credit_sum,
       coalesce(sum(c.AMT_CREDIT_SUM_DEBT), 0.0) AS debt_sum,
       coalesce(max(c.CREDIT_DAY_OVERDUE), 0) AS max_days_overdue,
       coalesce(sum(m.months), 0) AS n_balance_months,
       coalesce(sum(m.late_months), 0) AS n_late_months
FROM (SELECT DISTINCT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL) a
LEFT JOIN credits c ON c.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN months m ON m.SK_ID_BUREAU = c.SK_ID_BUREAU
GROUP BY a.SK_ID_CURR
