-- Numbers: largest gap between the shares of rows up to a value. Texts: half the sum of the differences between
-- shares; chr(1) stands for a missing text.
WITH train AS (SELECT * EXCLUDE (SK_ID_CURR, TARGET) FROM {clean_application_train}),
test AS (SELECT * EXCLUDE (SK_ID_CURR) FROM {clean_application_test}),
both_tables AS (SELECT 1 AS old, 0 AS new, * FROM train UNION ALL BY NAME SELECT 0 AS old, 1 AS new, * FROM test),
sizes AS (SELECT (SELECT count(*) FROM train) AS n_old, (SELECT count(*) FROM test) AS n_new),
texts AS (
    UNPIVOT (SELECT old, new, coalesce(COLUMNS(lambda c: c IN (
        'NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE',
        'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'OCCUPATION_TYPE', 'ORGANIZATION_TYPE'
    )), chr(1)) FROM both_tables) ON * EXCLUDE (old, new) INTO NAME column_name VALUE text
),
numbers AS (
    UNPIVOT (SELECT old, new, COLUMNS(* EXCLUDE (old, new,
        NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE,
        NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, WEEKDAY_APPR_PROCESS_START, OCCUPATION_TYPE, ORGANIZATION_TYPE
    ))::DOUBLE FROM both_tables) ON * EXCLUDE (old, new) INTO NAME column_name VALUE value
),
number_gaps AS (
    SELECT DISTINCT column_name, value,
           abs(sum(old) OVER w / n_old - sum(new) OVER w / n_new) AS gap
    FROM numbers, sizes
    WINDOW w AS (PARTITION BY column_name ORDER BY value)
),
text_counts AS (SELECT column_name, text, sum(old) AS old, sum(new) AS new FROM texts GROUP BY ALL)
SELECT column_name, max(gap) AS drift, CAST(NULL AS BIGINT) AS unseen_rows FROM number_gaps GROUP BY column_name
UNION ALL
SELECT column_name, sum(abs(old / n_old - new / n_new)) / 2, CAST(sum(CASE WHEN old = 0 THEN new ELSE 0 END) AS BIGINT)
FROM text_counts, sizes GROUP BY column_name
