-- Share of pairs of a TARGET = 1 and a TARGET = 0 row in which the first has the larger number, ties half.
-- A text's number is its share of TARGET = 1; chr(1) stands for a missing text.
WITH train AS (SELECT * FROM {clean_application_train} WHERE TARGET IN (0, 1)),
texts AS (
    UNPIVOT (SELECT TARGET, coalesce(COLUMNS(lambda c: c IN (
        'NAME_CONTRACT_TYPE', 'CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'NAME_TYPE_SUITE', 'NAME_INCOME_TYPE',
        'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'WEEKDAY_APPR_PROCESS_START', 'OCCUPATION_TYPE', 'ORGANIZATION_TYPE'
    )), chr(1)) FROM train) ON * EXCLUDE (TARGET) INTO NAME column_name VALUE text
),
numbers AS (
    UNPIVOT (SELECT TARGET, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET,
        NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE,
        NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, WEEKDAY_APPR_PROCESS_START, OCCUPATION_TYPE, ORGANIZATION_TYPE
    ))::DOUBLE FROM train) ON * EXCLUDE (TARGET) INTO NAME column_name VALUE value
    UNION ALL
    SELECT TARGET, column_name, avg(TARGET) OVER (PARTITION BY column_name, text) FROM texts
),
counts AS (
    SELECT column_name, value, sum(TARGET) AS ones, sum(1 - TARGET) AS zeros FROM numbers GROUP BY ALL
),
ranked AS (
    SELECT *, sum(zeros) OVER (PARTITION BY column_name ORDER BY value) - zeros / 2 AS zeros_below FROM counts
),
result AS (
    SELECT column_name, sum(ones * zeros_below) / (sum(ones) * sum(zeros)) AS auc
    FROM ranked GROUP BY column_name HAVING sum(ones) > 0 AND sum(zeros) > 0
)
SELECT column_name, auc, abs(2 * auc - 1) AS strength FROM result
