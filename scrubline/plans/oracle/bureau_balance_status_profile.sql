-- Distinct months per credit, in all and with each status.
SELECT SK_ID_BUREAU,
       count(DISTINCT MONTHS_BALANCE) AS n_months,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = 'C') AS months_c,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = 'X') AS months_x,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = '0') AS months_0,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = '1') AS months_1,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = '2') AS months_2,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = '3') AS months_3,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = '4') AS months_4,
       count(DISTINCT MONTHS_BALANCE) FILTER (STATUS = '5') AS months_5
FROM {clean_bureau_balance}
WHERE SK_ID_BUREAU IS NOT NULL
GROUP BY SK_ID_BUREAU
