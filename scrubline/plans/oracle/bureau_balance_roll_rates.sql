-- Status of a credit in one month and in the next, each combination of credit, month and status once.
WITH months AS (
    SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS
    FROM {clean_bureau_balance}
    WHERE SK_ID_BUREAU IS NOT NULL AND MONTHS_BALANCE IS NOT NULL
),
transitions AS (
    SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n_transitions
    FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY ALL
)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_status) AS share
FROM transitions
