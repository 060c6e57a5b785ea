-- Full refresh counts with raw-suite warnings and cleaned key violations per table.
WITH suite AS (
WITH f AS (
SELECT table_name, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM (
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, quantile_cont(SK_ID_CURR, 0.25) AS q1, quantile_cont(SK_ID_CURR, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, quantile_cont(TARGET, 0.25) AS q1, quantile_cont(TARGET, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, quantile_cont(CNT_CHILDREN, 0.25) AS q1, quantile_cont(CNT_CHILDREN, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, quantile_cont(AMT_INCOME_TOTAL, 0.25) AS q1, quantile_cont(AMT_INCOME_TOTAL, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, quantile_cont(AMT_CREDIT, 0.25) AS q1, quantile_cont(AMT_CREDIT, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, quantile_cont(AMT_ANNUITY, 0.25) AS q1, quantile_cont(AMT_ANNUITY, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, quantile_cont(AMT_GOODS_PRICE, 0.25) AS q1, quantile_cont(AMT_GOODS_PRICE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, quantile_cont(REGION_POPULATION_RELATIVE, 0.25) AS q1, quantile_cont(REGION_POPULATION_RELATIVE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, quantile_cont(DAYS_BIRTH, 0.25) AS q1, quantile_cont(DAYS_BIRTH, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, quantile_cont(DAYS_EMPLOYED, 0.25) AS q1, quantile_cont(DAYS_EMPLOYED, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, quantile_cont(DAYS_REGISTRATION, 0.25) AS q1, quantile_cont(DAYS_REGISTRATION, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, quantile_cont(DAYS_ID_PUBLISH, 0.25) AS q1, quantile_cont(DAYS_ID_PUBLISH, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, quantile_cont(OWN_CAR_AGE, 0.25) AS q1, quantile_cont(OWN_CAR_AGE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, quantile_cont(FLAG_MOBIL, 0.25) AS q1, quantile_cont(FLAG_MOBIL, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, quantile_cont(FLAG_EMP_PHONE, 0.25) AS q1, quantile_cont(FLAG_EMP_PHONE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, quantile_cont(FLAG_WORK_PHONE, 0.25) AS q1, quantile_cont(FLAG_WORK_PHONE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, quantile_cont(FLAG_PHONE, 0.25) AS q1, quantile_cont(FLAG_PHONE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, quantile_cont(FLAG_EMAIL, 0.25) AS q1, quantile_cont(FLAG_EMAIL, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, quantile_cont(CNT_FAM_MEMBERS, 0.25) AS q1, quantile_cont(CNT_FAM_MEMBERS, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, quantile_cont(REGION_RATING_CLIENT, 0.25) AS q1, quantile_cont(REGION_RATING_CLIENT, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, quantile_cont(HOUR_APPR_PROCESS_START, 0.25) AS q1, quantile_cont(HOUR_APPR_PROCESS_START, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, quantile_cont(EXT_SOURCE_1, 0.25) AS q1, quantile_cont(EXT_SOURCE_1, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, quantile_cont(EXT_SOURCE_2, 0.25) AS q1, quantile_cont(EXT_SOURCE_2, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, quantile_cont(EXT_SOURCE_3, 0.25) AS q1, quantile_cont(EXT_SOURCE_3, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'APARTMENTS_AVG' AS column_name, quantile_cont(APARTMENTS_AVG, 0.25) AS q1, quantile_cont(APARTMENTS_AVG, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'BASEMENTAREA_AVG' AS column_name, quantile_cont(BASEMENTAREA_AVG, 0.25) AS q1, quantile_cont(BASEMENTAREA_AVG, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'YEARS_BUILD_AVG' AS column_name, quantile_cont(YEARS_BUILD_AVG, 0.25) AS q1, quantile_cont(YEARS_BUILD_AVG, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'LIVINGAREA_AVG' AS column_name, quantile_cont(LIVINGAREA_AVG, 0.25) AS q1, quantile_cont(LIVINGAREA_AVG, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TOTALAREA_MODE' AS column_name, quantile_cont(TOTALAREA_MODE, 0.25) AS q1, quantile_cont(TOTALAREA_MODE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, quantile_cont(OBS_30_CNT_SOCIAL_CIRCLE, 0.25) AS q1, quantile_cont(OBS_30_CNT_SOCIAL_CIRCLE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, quantile_cont(DEF_30_CNT_SOCIAL_CIRCLE, 0.25) AS q1, quantile_cont(DEF_30_CNT_SOCIAL_CIRCLE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, quantile_cont(DAYS_LAST_PHONE_CHANGE, 0.25) AS q1, quantile_cont(DAYS_LAST_PHONE_CHANGE, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, quantile_cont(FLAG_DOCUMENT_3, 0.25) AS q1, quantile_cont(FLAG_DOCUMENT_3, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, quantile_cont(AMT_REQ_CREDIT_BUREAU_YEAR, 0.25) AS q1, quantile_cont(AMT_REQ_CREDIT_BUREAU_YEAR, 0.75) AS q3 FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, quantile_cont(SK_ID_CURR, 0.25) AS q1, quantile_cont(SK_ID_CURR, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, quantile_cont(CNT_CHILDREN, 0.25) AS q1, quantile_cont(CNT_CHILDREN, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, quantile_cont(AMT_INCOME_TOTAL, 0.25) AS q1, quantile_cont(AMT_INCOME_TOTAL, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, quantile_cont(AMT_CREDIT, 0.25) AS q1, quantile_cont(AMT_CREDIT, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, quantile_cont(AMT_ANNUITY, 0.25) AS q1, quantile_cont(AMT_ANNUITY, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, quantile_cont(AMT_GOODS_PRICE, 0.25) AS q1, quantile_cont(AMT_GOODS_PRICE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, quantile_cont(REGION_POPULATION_RELATIVE, 0.25) AS q1, quantile_cont(REGION_POPULATION_RELATIVE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, quantile_cont(DAYS_BIRTH, 0.25) AS q1, quantile_cont(DAYS_BIRTH, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, quantile_cont(DAYS_EMPLOYED, 0.25) AS q1, quantile_cont(DAYS_EMPLOYED, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, quantile_cont(DAYS_REGISTRATION, 0.25) AS q1, quantile_cont(DAYS_REGISTRATION, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, quantile_cont(DAYS_ID_PUBLISH, 0.25) AS q1, quantile_cont(DAYS_ID_PUBLISH, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, quantile_cont(OWN_CAR_AGE, 0.25) AS q1, quantile_cont(OWN_CAR_AGE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, quantile_cont(FLAG_MOBIL, 0.25) AS q1, quantile_cont(FLAG_MOBIL, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, quantile_cont(FLAG_EMP_PHONE, 0.25) AS q1, quantile_cont(FLAG_EMP_PHONE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, quantile_cont(FLAG_WORK_PHONE, 0.25) AS q1, quantile_cont(FLAG_WORK_PHONE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, quantile_cont(FLAG_PHONE, 0.25) AS q1, quantile_cont(FLAG_PHONE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, quantile_cont(FLAG_EMAIL, 0.25) AS q1, quantile_cont(FLAG_EMAIL, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, quantile_cont(CNT_FAM_MEMBERS, 0.25) AS q1, quantile_cont(CNT_FAM_MEMBERS, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, quantile_cont(REGION_RATING_CLIENT, 0.25) AS q1, quantile_cont(REGION_RATING_CLIENT, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, quantile_cont(HOUR_APPR_PROCESS_START, 0.25) AS q1, quantile_cont(HOUR_APPR_PROCESS_START, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, quantile_cont(EXT_SOURCE_1, 0.25) AS q1, quantile_cont(EXT_SOURCE_1, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, quantile_cont(EXT_SOURCE_2, 0.25) AS q1, quantile_cont(EXT_SOURCE_2, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, quantile_cont(EXT_SOURCE_3, 0.25) AS q1, quantile_cont(EXT_SOURCE_3, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'APARTMENTS_AVG' AS column_name, quantile_cont(APARTMENTS_AVG, 0.25) AS q1, quantile_cont(APARTMENTS_AVG, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'BASEMENTAREA_AVG' AS column_name, quantile_cont(BASEMENTAREA_AVG, 0.25) AS q1, quantile_cont(BASEMENTAREA_AVG, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'YEARS_BUILD_AVG' AS column_name, quantile_cont(YEARS_BUILD_AVG, 0.25) AS q1, quantile_cont(YEARS_BUILD_AVG, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'LIVINGAREA_AVG' AS column_name, quantile_cont(LIVINGAREA_AVG, 0.25) AS q1, quantile_cont(LIVINGAREA_AVG, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'TOTALAREA_MODE' AS column_name, quantile_cont(TOTALAREA_MODE, 0.25) AS q1, quantile_cont(TOTALAREA_MODE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, quantile_cont(OBS_30_CNT_SOCIAL_CIRCLE, 0.25) AS q1, quantile_cont(OBS_30_CNT_SOCIAL_CIRCLE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, quantile_cont(DEF_30_CNT_SOCIAL_CIRCLE, 0.25) AS q1, quantile_cont(DEF_30_CNT_SOCIAL_CIRCLE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, quantile_cont(DAYS_LAST_PHONE_CHANGE, 0.25) AS q1, quantile_cont(DAYS_LAST_PHONE_CHANGE, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, quantile_cont(FLAG_DOCUMENT_3, 0.25) AS q1, quantile_cont(FLAG_DOCUMENT_3, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, quantile_cont(AMT_REQ_CREDIT_BUREAU_YEAR, 0.25) AS q1, quantile_cont(AMT_REQ_CREDIT_BUREAU_YEAR, 0.75) AS q3 FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, quantile_cont(SK_ID_BUREAU, 0.25) AS q1, quantile_cont(SK_ID_BUREAU, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, quantile_cont(SK_ID_CURR, 0.25) AS q1, quantile_cont(SK_ID_CURR, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, quantile_cont(DAYS_CREDIT, 0.25) AS q1, quantile_cont(DAYS_CREDIT, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, quantile_cont(CREDIT_DAY_OVERDUE, 0.25) AS q1, quantile_cont(CREDIT_DAY_OVERDUE, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, quantile_cont(DAYS_CREDIT_ENDDATE, 0.25) AS q1, quantile_cont(DAYS_CREDIT_ENDDATE, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, quantile_cont(DAYS_ENDDATE_FACT, 0.25) AS q1, quantile_cont(DAYS_ENDDATE_FACT, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, quantile_cont(AMT_CREDIT_MAX_OVERDUE, 0.25) AS q1, quantile_cont(AMT_CREDIT_MAX_OVERDUE, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, quantile_cont(CNT_CREDIT_PROLONG, 0.25) AS q1, quantile_cont(CNT_CREDIT_PROLONG, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, quantile_cont(AMT_CREDIT_SUM, 0.25) AS q1, quantile_cont(AMT_CREDIT_SUM, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, quantile_cont(AMT_CREDIT_SUM_DEBT, 0.25) AS q1, quantile_cont(AMT_CREDIT_SUM_DEBT, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, quantile_cont(AMT_CREDIT_SUM_LIMIT, 0.25) AS q1, quantile_cont(AMT_CREDIT_SUM_LIMIT, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, quantile_cont(AMT_CREDIT_SUM_OVERDUE, 0.25) AS q1, quantile_cont(AMT_CREDIT_SUM_OVERDUE, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, quantile_cont(DAYS_CREDIT_UPDATE, 0.25) AS q1, quantile_cont(DAYS_CREDIT_UPDATE, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, quantile_cont(AMT_ANNUITY, 0.25) AS q1, quantile_cont(AMT_ANNUITY, 0.75) AS q3 FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, quantile_cont(SK_ID_BUREAU, 0.25) AS q1, quantile_cont(SK_ID_BUREAU, 0.75) AS q3 FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, quantile_cont(MONTHS_BALANCE, 0.25) AS q1, quantile_cont(MONTHS_BALANCE, 0.75) AS q3 FROM bureau_balance
) WHERE q1 IS NOT NULL AND q3 <> q1
)
SELECT table_name, 'missing' AS check_name, column_name, missing_count AS n_rows, CASE WHEN missing_pct >= 50 THEN 'warning' ELSE 'info' END AS severity FROM (
SELECT * FROM (
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, count(*) FILTER (WHERE "SK_ID_CURR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "SK_ID_CURR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, count(*) FILTER (WHERE "TARGET" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "TARGET" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_CONTRACT_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_CONTRACT_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, count(*) FILTER (WHERE "CODE_GENDER" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CODE_GENDER" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*) FILTER (WHERE "FLAG_OWN_CAR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_OWN_CAR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*) FILTER (WHERE "FLAG_OWN_REALTY" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_OWN_REALTY" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, count(*) FILTER (WHERE "CNT_CHILDREN" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CNT_CHILDREN" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, count(*) FILTER (WHERE "AMT_INCOME_TOTAL" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_INCOME_TOTAL" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) FILTER (WHERE "AMT_ANNUITY" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_ANNUITY" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(*) FILTER (WHERE "AMT_GOODS_PRICE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_GOODS_PRICE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) FILTER (WHERE "NAME_TYPE_SUITE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_TYPE_SUITE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_INCOME_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_INCOME_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_EDUCATION_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_EDUCATION_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*) FILTER (WHERE "NAME_FAMILY_STATUS" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_FAMILY_STATUS" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_HOUSING_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_HOUSING_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, count(*) FILTER (WHERE "REGION_POPULATION_RELATIVE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "REGION_POPULATION_RELATIVE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, count(*) FILTER (WHERE "DAYS_BIRTH" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_BIRTH" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, count(*) FILTER (WHERE "DAYS_EMPLOYED" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_EMPLOYED" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, count(*) FILTER (WHERE "DAYS_REGISTRATION" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_REGISTRATION" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, count(*) FILTER (WHERE "DAYS_ID_PUBLISH" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_ID_PUBLISH" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, count(*) FILTER (WHERE "OWN_CAR_AGE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "OWN_CAR_AGE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, count(*) FILTER (WHERE "FLAG_MOBIL" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_MOBIL" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, count(*) FILTER (WHERE "FLAG_EMP_PHONE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_EMP_PHONE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, count(*) FILTER (WHERE "FLAG_WORK_PHONE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_WORK_PHONE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, count(*) FILTER (WHERE "FLAG_PHONE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_PHONE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, count(*) FILTER (WHERE "FLAG_EMAIL" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_EMAIL" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(*) FILTER (WHERE "OCCUPATION_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "OCCUPATION_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, count(*) FILTER (WHERE "CNT_FAM_MEMBERS" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CNT_FAM_MEMBERS" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, count(*) FILTER (WHERE "REGION_RATING_CLIENT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "REGION_RATING_CLIENT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) FILTER (WHERE "WEEKDAY_APPR_PROCESS_START" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "WEEKDAY_APPR_PROCESS_START" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(*) FILTER (WHERE "HOUR_APPR_PROCESS_START" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "HOUR_APPR_PROCESS_START" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(*) FILTER (WHERE "ORGANIZATION_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "ORGANIZATION_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, count(*) FILTER (WHERE "EXT_SOURCE_1" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "EXT_SOURCE_1" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, count(*) FILTER (WHERE "EXT_SOURCE_2" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "EXT_SOURCE_2" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, count(*) FILTER (WHERE "EXT_SOURCE_3" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "EXT_SOURCE_3" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'APARTMENTS_AVG' AS column_name, count(*) FILTER (WHERE "APARTMENTS_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "APARTMENTS_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'BASEMENTAREA_AVG' AS column_name, count(*) FILTER (WHERE "BASEMENTAREA_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "BASEMENTAREA_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'YEARS_BUILD_AVG' AS column_name, count(*) FILTER (WHERE "YEARS_BUILD_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "YEARS_BUILD_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'LIVINGAREA_AVG' AS column_name, count(*) FILTER (WHERE "LIVINGAREA_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "LIVINGAREA_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TOTALAREA_MODE' AS column_name, count(*) FILTER (WHERE "TOTALAREA_MODE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "TOTALAREA_MODE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) FILTER (WHERE "OBS_30_CNT_SOCIAL_CIRCLE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "OBS_30_CNT_SOCIAL_CIRCLE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) FILTER (WHERE "DEF_30_CNT_SOCIAL_CIRCLE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DEF_30_CNT_SOCIAL_CIRCLE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(*) FILTER (WHERE "DAYS_LAST_PHONE_CHANGE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_LAST_PHONE_CHANGE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, count(*) FILTER (WHERE "FLAG_DOCUMENT_3" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_DOCUMENT_3" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(*) FILTER (WHERE "AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, count(*) FILTER (WHERE "SK_ID_CURR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "SK_ID_CURR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_CONTRACT_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_CONTRACT_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, count(*) FILTER (WHERE "CODE_GENDER" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CODE_GENDER" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*) FILTER (WHERE "FLAG_OWN_CAR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_OWN_CAR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*) FILTER (WHERE "FLAG_OWN_REALTY" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_OWN_REALTY" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, count(*) FILTER (WHERE "CNT_CHILDREN" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CNT_CHILDREN" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, count(*) FILTER (WHERE "AMT_INCOME_TOTAL" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_INCOME_TOTAL" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) FILTER (WHERE "AMT_ANNUITY" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_ANNUITY" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(*) FILTER (WHERE "AMT_GOODS_PRICE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_GOODS_PRICE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) FILTER (WHERE "NAME_TYPE_SUITE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_TYPE_SUITE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_INCOME_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_INCOME_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_EDUCATION_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_EDUCATION_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*) FILTER (WHERE "NAME_FAMILY_STATUS" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_FAMILY_STATUS" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*) FILTER (WHERE "NAME_HOUSING_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "NAME_HOUSING_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, count(*) FILTER (WHERE "REGION_POPULATION_RELATIVE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "REGION_POPULATION_RELATIVE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, count(*) FILTER (WHERE "DAYS_BIRTH" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_BIRTH" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, count(*) FILTER (WHERE "DAYS_EMPLOYED" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_EMPLOYED" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, count(*) FILTER (WHERE "DAYS_REGISTRATION" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_REGISTRATION" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, count(*) FILTER (WHERE "DAYS_ID_PUBLISH" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_ID_PUBLISH" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, count(*) FILTER (WHERE "OWN_CAR_AGE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "OWN_CAR_AGE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, count(*) FILTER (WHERE "FLAG_MOBIL" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_MOBIL" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, count(*) FILTER (WHERE "FLAG_EMP_PHONE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_EMP_PHONE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, count(*) FILTER (WHERE "FLAG_WORK_PHONE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_WORK_PHONE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, count(*) FILTER (WHERE "FLAG_PHONE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_PHONE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, count(*) FILTER (WHERE "FLAG_EMAIL" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_EMAIL" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(*) FILTER (WHERE "OCCUPATION_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "OCCUPATION_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, count(*) FILTER (WHERE "CNT_FAM_MEMBERS" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CNT_FAM_MEMBERS" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, count(*) FILTER (WHERE "REGION_RATING_CLIENT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "REGION_RATING_CLIENT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) FILTER (WHERE "WEEKDAY_APPR_PROCESS_START" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "WEEKDAY_APPR_PROCESS_START" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(*) FILTER (WHERE "HOUR_APPR_PROCESS_START" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "HOUR_APPR_PROCESS_START" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(*) FILTER (WHERE "ORGANIZATION_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "ORGANIZATION_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, count(*) FILTER (WHERE "EXT_SOURCE_1" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "EXT_SOURCE_1" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, count(*) FILTER (WHERE "EXT_SOURCE_2" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "EXT_SOURCE_2" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, count(*) FILTER (WHERE "EXT_SOURCE_3" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "EXT_SOURCE_3" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'APARTMENTS_AVG' AS column_name, count(*) FILTER (WHERE "APARTMENTS_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "APARTMENTS_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'BASEMENTAREA_AVG' AS column_name, count(*) FILTER (WHERE "BASEMENTAREA_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "BASEMENTAREA_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'YEARS_BUILD_AVG' AS column_name, count(*) FILTER (WHERE "YEARS_BUILD_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "YEARS_BUILD_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'LIVINGAREA_AVG' AS column_name, count(*) FILTER (WHERE "LIVINGAREA_AVG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "LIVINGAREA_AVG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'TOTALAREA_MODE' AS column_name, count(*) FILTER (WHERE "TOTALAREA_MODE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "TOTALAREA_MODE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) FILTER (WHERE "OBS_30_CNT_SOCIAL_CIRCLE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "OBS_30_CNT_SOCIAL_CIRCLE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) FILTER (WHERE "DEF_30_CNT_SOCIAL_CIRCLE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DEF_30_CNT_SOCIAL_CIRCLE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(*) FILTER (WHERE "DAYS_LAST_PHONE_CHANGE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_LAST_PHONE_CHANGE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, count(*) FILTER (WHERE "FLAG_DOCUMENT_3" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "FLAG_DOCUMENT_3" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(*) FILTER (WHERE "AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, count(*) FILTER (WHERE "SK_ID_BUREAU" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "SK_ID_BUREAU" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, count(*) FILTER (WHERE "SK_ID_CURR" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "SK_ID_CURR" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, count(*) FILTER (WHERE "CREDIT_ACTIVE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CREDIT_ACTIVE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, count(*) FILTER (WHERE "CREDIT_CURRENCY" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CREDIT_CURRENCY" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, count(*) FILTER (WHERE "DAYS_CREDIT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_CREDIT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, count(*) FILTER (WHERE "CREDIT_DAY_OVERDUE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CREDIT_DAY_OVERDUE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, count(*) FILTER (WHERE "DAYS_CREDIT_ENDDATE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_CREDIT_ENDDATE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, count(*) FILTER (WHERE "DAYS_ENDDATE_FACT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_ENDDATE_FACT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT_MAX_OVERDUE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT_MAX_OVERDUE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, count(*) FILTER (WHERE "CNT_CREDIT_PROLONG" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CNT_CREDIT_PROLONG" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT_SUM" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT_SUM" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT_SUM_DEBT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT_SUM_DEBT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT_SUM_LIMIT" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT_SUM_LIMIT" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, count(*) FILTER (WHERE "AMT_CREDIT_SUM_OVERDUE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_CREDIT_SUM_OVERDUE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, count(*) FILTER (WHERE "CREDIT_TYPE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "CREDIT_TYPE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, count(*) FILTER (WHERE "DAYS_CREDIT_UPDATE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "DAYS_CREDIT_UPDATE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) FILTER (WHERE "AMT_ANNUITY" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "AMT_ANNUITY" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, count(*) FILTER (WHERE "SK_ID_BUREAU" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "SK_ID_BUREAU" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(*) FILTER (WHERE "MONTHS_BALANCE" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "MONTHS_BALANCE" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, count(*) FILTER (WHERE "STATUS" IS NULL) AS missing_count, round_even(CAST(count(*) FILTER (WHERE "STATUS" IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) * CAST(100 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS missing_pct FROM bureau_balance
) WHERE missing_count > 0
)
UNION ALL
SELECT table_name, 'invalid_category', column_name, invalid_count, 'warning' FROM (
SELECT * FROM (
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NOT NULL AND NAME_CONTRACT_TYPE NOT IN ('Cash loans', 'Revolving loans')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, count(*) FILTER (WHERE CODE_GENDER IS NOT NULL AND CODE_GENDER NOT IN ('M', 'F', 'XNA')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*) FILTER (WHERE FLAG_OWN_CAR IS NOT NULL AND FLAG_OWN_CAR NOT IN ('Y', 'N')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NOT NULL AND FLAG_OWN_REALTY NOT IN ('Y', 'N')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NOT NULL AND NAME_TYPE_SUITE NOT IN ('Unaccompanied', 'Family', 'Spouse, partner', 'Children', 'Other_B', 'Other_A', 'Group of people')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NOT NULL AND NAME_INCOME_TYPE NOT IN ('Working', 'Commercial associate', 'Pensioner', 'State servant', 'Unemployed', 'Student', 'Businessman', 'Maternity leave')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NOT NULL AND NAME_EDUCATION_TYPE NOT IN ('Secondary / secondary special', 'Higher education', 'Incomplete higher', 'Lower secondary', 'Academic degree')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NOT NULL AND NAME_FAMILY_STATUS NOT IN ('Single / not married', 'Married', 'Civil marriage', 'Separated', 'Widow', 'Unknown')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NOT NULL AND NAME_HOUSING_TYPE NOT IN ('House / apartment', 'With parents', 'Municipal apartment', 'Rented apartment', 'Office apartment', 'Co-op apartment')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL AND WEEKDAY_APPR_PROCESS_START NOT IN ('MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY')) AS invalid_count FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NOT NULL AND NAME_CONTRACT_TYPE NOT IN ('Cash loans', 'Revolving loans')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, count(*) FILTER (WHERE CODE_GENDER IS NOT NULL AND CODE_GENDER NOT IN ('M', 'F', 'XNA')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*) FILTER (WHERE FLAG_OWN_CAR IS NOT NULL AND FLAG_OWN_CAR NOT IN ('Y', 'N')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NOT NULL AND FLAG_OWN_REALTY NOT IN ('Y', 'N')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NOT NULL AND NAME_TYPE_SUITE NOT IN ('Unaccompanied', 'Family', 'Spouse, partner', 'Children', 'Other_B', 'Other_A', 'Group of people')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NOT NULL AND NAME_INCOME_TYPE NOT IN ('Working', 'Commercial associate', 'Pensioner', 'State servant', 'Unemployed', 'Student', 'Businessman', 'Maternity leave')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NOT NULL AND NAME_EDUCATION_TYPE NOT IN ('Secondary / secondary special', 'Higher education', 'Incomplete higher', 'Lower secondary', 'Academic degree')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NOT NULL AND NAME_FAMILY_STATUS NOT IN ('Single / not married', 'Married', 'Civil marriage', 'Separated', 'Widow', 'Unknown')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NOT NULL AND NAME_HOUSING_TYPE NOT IN ('House / apartment', 'With parents', 'Municipal apartment', 'Rented apartment', 'Office apartment', 'Co-op apartment')) AS invalid_count FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL AND WEEKDAY_APPR_PROCESS_START NOT IN ('MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY')) AS invalid_count FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, count(*) FILTER (WHERE CREDIT_ACTIVE IS NOT NULL AND CREDIT_ACTIVE NOT IN ('Active', 'Closed', 'Sold', 'Bad debt')) AS invalid_count FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, count(*) FILTER (WHERE CREDIT_CURRENCY IS NOT NULL AND CREDIT_CURRENCY NOT IN ('currency 1', 'currency 2', 'currency 3', 'currency 4')) AS invalid_count FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, count(*) FILTER (WHERE STATUS IS NOT NULL AND STATUS NOT IN ('C', 'X', '0', '1', '2', '3', '4', '5')) AS invalid_count FROM bureau_balance
) WHERE invalid_count > 0
)
UNION ALL
SELECT table_name, 'iqr_outliers', column_name, outlier_count, 'info' FROM (
SELECT * FROM (
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'SK_ID_CURR' AND (x.SK_ID_CURR < f.low OR x.SK_ID_CURR > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'TARGET' AND (x.TARGET < f.low OR x.TARGET > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'CNT_CHILDREN' AND (x.CNT_CHILDREN < f.low OR x.CNT_CHILDREN > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'AMT_INCOME_TOTAL' AND (x.AMT_INCOME_TOTAL < f.low OR x.AMT_INCOME_TOTAL > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'AMT_CREDIT' AND (x.AMT_CREDIT < f.low OR x.AMT_CREDIT > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'AMT_ANNUITY' AND (x.AMT_ANNUITY < f.low OR x.AMT_ANNUITY > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'AMT_GOODS_PRICE' AND (x.AMT_GOODS_PRICE < f.low OR x.AMT_GOODS_PRICE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'REGION_POPULATION_RELATIVE' AND (x.REGION_POPULATION_RELATIVE < f.low OR x.REGION_POPULATION_RELATIVE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'DAYS_BIRTH' AND (x.DAYS_BIRTH < f.low OR x.DAYS_BIRTH > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'DAYS_EMPLOYED' AND (x.DAYS_EMPLOYED < f.low OR x.DAYS_EMPLOYED > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'DAYS_REGISTRATION' AND (x.DAYS_REGISTRATION < f.low OR x.DAYS_REGISTRATION > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'DAYS_ID_PUBLISH' AND (x.DAYS_ID_PUBLISH < f.low OR x.DAYS_ID_PUBLISH > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'OWN_CAR_AGE' AND (x.OWN_CAR_AGE < f.low OR x.OWN_CAR_AGE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'FLAG_MOBIL' AND (x.FLAG_MOBIL < f.low OR x.FLAG_MOBIL > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'FLAG_EMP_PHONE' AND (x.FLAG_EMP_PHONE < f.low OR x.FLAG_EMP_PHONE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'FLAG_WORK_PHONE' AND (x.FLAG_WORK_PHONE < f.low OR x.FLAG_WORK_PHONE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'FLAG_PHONE' AND (x.FLAG_PHONE < f.low OR x.FLAG_PHONE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'FLAG_EMAIL' AND (x.FLAG_EMAIL < f.low OR x.FLAG_EMAIL > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'CNT_FAM_MEMBERS' AND (x.CNT_FAM_MEMBERS < f.low OR x.CNT_FAM_MEMBERS > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'REGION_RATING_CLIENT' AND (x.REGION_RATING_CLIENT < f.low OR x.REGION_RATING_CLIENT > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'HOUR_APPR_PROCESS_START' AND (x.HOUR_APPR_PROCESS_START < f.low OR x.HOUR_APPR_PROCESS_START > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'EXT_SOURCE_1' AND (x.EXT_SOURCE_1 < f.low OR x.EXT_SOURCE_1 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'EXT_SOURCE_2' AND (x.EXT_SOURCE_2 < f.low OR x.EXT_SOURCE_2 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'EXT_SOURCE_3' AND (x.EXT_SOURCE_3 < f.low OR x.EXT_SOURCE_3 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'APARTMENTS_AVG' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'APARTMENTS_AVG' AND (x.APARTMENTS_AVG < f.low OR x.APARTMENTS_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'BASEMENTAREA_AVG' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'BASEMENTAREA_AVG' AND (x.BASEMENTAREA_AVG < f.low OR x.BASEMENTAREA_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'YEARS_BUILD_AVG' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'YEARS_BUILD_AVG' AND (x.YEARS_BUILD_AVG < f.low OR x.YEARS_BUILD_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'LIVINGAREA_AVG' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'LIVINGAREA_AVG' AND (x.LIVINGAREA_AVG < f.low OR x.LIVINGAREA_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'TOTALAREA_MODE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'TOTALAREA_MODE' AND (x.TOTALAREA_MODE < f.low OR x.TOTALAREA_MODE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'OBS_30_CNT_SOCIAL_CIRCLE' AND (x.OBS_30_CNT_SOCIAL_CIRCLE < f.low OR x.OBS_30_CNT_SOCIAL_CIRCLE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'DEF_30_CNT_SOCIAL_CIRCLE' AND (x.DEF_30_CNT_SOCIAL_CIRCLE < f.low OR x.DEF_30_CNT_SOCIAL_CIRCLE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'DAYS_LAST_PHONE_CHANGE' AND (x.DAYS_LAST_PHONE_CHANGE < f.low OR x.DAYS_LAST_PHONE_CHANGE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'FLAG_DOCUMENT_3' AND (x.FLAG_DOCUMENT_3 < f.low OR x.FLAG_DOCUMENT_3 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, (SELECT count(*) FROM application_train x, f WHERE f.table_name = 'application_train' AND f.column_name = 'AMT_REQ_CREDIT_BUREAU_YEAR' AND (x.AMT_REQ_CREDIT_BUREAU_YEAR < f.low OR x.AMT_REQ_CREDIT_BUREAU_YEAR > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'SK_ID_CURR' AND (x.SK_ID_CURR < f.low OR x.SK_ID_CURR > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'CNT_CHILDREN' AND (x.CNT_CHILDREN < f.low OR x.CNT_CHILDREN > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'AMT_INCOME_TOTAL' AND (x.AMT_INCOME_TOTAL < f.low OR x.AMT_INCOME_TOTAL > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'AMT_CREDIT' AND (x.AMT_CREDIT < f.low OR x.AMT_CREDIT > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'AMT_ANNUITY' AND (x.AMT_ANNUITY < f.low OR x.AMT_ANNUITY > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'AMT_GOODS_PRICE' AND (x.AMT_GOODS_PRICE < f.low OR x.AMT_GOODS_PRICE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'REGION_POPULATION_RELATIVE' AND (x.REGION_POPULATION_RELATIVE < f.low OR x.REGION_POPULATION_RELATIVE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'DAYS_BIRTH' AND (x.DAYS_BIRTH < f.low OR x.DAYS_BIRTH > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'DAYS_EMPLOYED' AND (x.DAYS_EMPLOYED < f.low OR x.DAYS_EMPLOYED > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'DAYS_REGISTRATION' AND (x.DAYS_REGISTRATION < f.low OR x.DAYS_REGISTRATION > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'DAYS_ID_PUBLISH' AND (x.DAYS_ID_PUBLISH < f.low OR x.DAYS_ID_PUBLISH > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'OWN_CAR_AGE' AND (x.OWN_CAR_AGE < f.low OR x.OWN_CAR_AGE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'FLAG_MOBIL' AND (x.FLAG_MOBIL < f.low OR x.FLAG_MOBIL > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'FLAG_EMP_PHONE' AND (x.FLAG_EMP_PHONE < f.low OR x.FLAG_EMP_PHONE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'FLAG_WORK_PHONE' AND (x.FLAG_WORK_PHONE < f.low OR x.FLAG_WORK_PHONE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'FLAG_PHONE' AND (x.FLAG_PHONE < f.low OR x.FLAG_PHONE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'FLAG_EMAIL' AND (x.FLAG_EMAIL < f.low OR x.FLAG_EMAIL > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'CNT_FAM_MEMBERS' AND (x.CNT_FAM_MEMBERS < f.low OR x.CNT_FAM_MEMBERS > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'REGION_RATING_CLIENT' AND (x.REGION_RATING_CLIENT < f.low OR x.REGION_RATING_CLIENT > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'HOUR_APPR_PROCESS_START' AND (x.HOUR_APPR_PROCESS_START < f.low OR x.HOUR_APPR_PROCESS_START > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'EXT_SOURCE_1' AND (x.EXT_SOURCE_1 < f.low OR x.EXT_SOURCE_1 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'EXT_SOURCE_2' AND (x.EXT_SOURCE_2 < f.low OR x.EXT_SOURCE_2 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'EXT_SOURCE_3' AND (x.EXT_SOURCE_3 < f.low OR x.EXT_SOURCE_3 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'APARTMENTS_AVG' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'APARTMENTS_AVG' AND (x.APARTMENTS_AVG < f.low OR x.APARTMENTS_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'BASEMENTAREA_AVG' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'BASEMENTAREA_AVG' AND (x.BASEMENTAREA_AVG < f.low OR x.BASEMENTAREA_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'YEARS_BUILD_AVG' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'YEARS_BUILD_AVG' AND (x.YEARS_BUILD_AVG < f.low OR x.YEARS_BUILD_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'LIVINGAREA_AVG' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'LIVINGAREA_AVG' AND (x.LIVINGAREA_AVG < f.low OR x.LIVINGAREA_AVG > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'TOTALAREA_MODE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'TOTALAREA_MODE' AND (x.TOTALAREA_MODE < f.low OR x.TOTALAREA_MODE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'OBS_30_CNT_SOCIAL_CIRCLE' AND (x.OBS_30_CNT_SOCIAL_CIRCLE < f.low OR x.OBS_30_CNT_SOCIAL_CIRCLE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'DEF_30_CNT_SOCIAL_CIRCLE' AND (x.DEF_30_CNT_SOCIAL_CIRCLE < f.low OR x.DEF_30_CNT_SOCIAL_CIRCLE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'DAYS_LAST_PHONE_CHANGE' AND (x.DAYS_LAST_PHONE_CHANGE < f.low OR x.DAYS_LAST_PHONE_CHANGE > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'FLAG_DOCUMENT_3' AND (x.FLAG_DOCUMENT_3 < f.low OR x.FLAG_DOCUMENT_3 > f.high)) AS outlier_count
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, (SELECT count(*) FROM application_test x, f WHERE f.table_name = 'application_test' AND f.column_name = 'AMT_REQ_CREDIT_BUREAU_YEAR' AND (x.AMT_REQ_CREDIT_BUREAU_YEAR < f.low OR x.AMT_REQ_CREDIT_BUREAU_YEAR > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'SK_ID_BUREAU' AND (x.SK_ID_BUREAU < f.low OR x.SK_ID_BUREAU > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'SK_ID_CURR' AND (x.SK_ID_CURR < f.low OR x.SK_ID_CURR > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'DAYS_CREDIT' AND (x.DAYS_CREDIT < f.low OR x.DAYS_CREDIT > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'CREDIT_DAY_OVERDUE' AND (x.CREDIT_DAY_OVERDUE < f.low OR x.CREDIT_DAY_OVERDUE > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'DAYS_CREDIT_ENDDATE' AND (x.DAYS_CREDIT_ENDDATE < f.low OR x.DAYS_CREDIT_ENDDATE > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'DAYS_ENDDATE_FACT' AND (x.DAYS_ENDDATE_FACT < f.low OR x.DAYS_ENDDATE_FACT > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'AMT_CREDIT_MAX_OVERDUE' AND (x.AMT_CREDIT_MAX_OVERDUE < f.low OR x.AMT_CREDIT_MAX_OVERDUE > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'CNT_CREDIT_PROLONG' AND (x.CNT_CREDIT_PROLONG < f.low OR x.CNT_CREDIT_PROLONG > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'AMT_CREDIT_SUM' AND (x.AMT_CREDIT_SUM < f.low OR x.AMT_CREDIT_SUM > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'AMT_CREDIT_SUM_DEBT' AND (x.AMT_CREDIT_SUM_DEBT < f.low OR x.AMT_CREDIT_SUM_DEBT > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'AMT_CREDIT_SUM_LIMIT' AND (x.AMT_CREDIT_SUM_LIMIT < f.low OR x.AMT_CREDIT_SUM_LIMIT > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'AMT_CREDIT_SUM_OVERDUE' AND (x.AMT_CREDIT_SUM_OVERDUE < f.low OR x.AMT_CREDIT_SUM_OVERDUE > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'DAYS_CREDIT_UPDATE' AND (x.DAYS_CREDIT_UPDATE < f.low OR x.DAYS_CREDIT_UPDATE > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, (SELECT count(*) FROM bureau x, f WHERE f.table_name = 'bureau' AND f.column_name = 'AMT_ANNUITY' AND (x.AMT_ANNUITY < f.low OR x.AMT_ANNUITY > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, (SELECT count(*) FROM bureau_balance x, f WHERE f.table_name = 'bureau_balance' AND f.column_name = 'SK_ID_BUREAU' AND (x.SK_ID_BUREAU < f.low OR x.SK_ID_BUREAU > f.high)) AS outlier_count
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, (SELECT count(*) FROM bureau_balance x, f WHERE f.table_name = 'bureau_balance' AND f.column_name = 'MONTHS_BALANCE' AND (x.MONTHS_BALANCE < f.low OR x.MONTHS_BALANCE > f.high)) AS outlier_count
) WHERE outlier_count > 0
)
),
c_application_train AS (
WITH caps AS (
    SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS cap_income,
           quantile_cont(AMT_CREDIT, 0.99) AS cap_credit,
           quantile_cont(AMT_ANNUITY, 0.99) AS cap_annuity
    FROM application_train
),
prepared AS (
    SELECT a.* REPLACE (
        coalesce(CODE_GENDER, 'XNA') AS CODE_GENDER,
        CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
        CASE WHEN AMT_INCOME_TOTAL > cap_income THEN cap_income ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
        CASE WHEN AMT_CREDIT > cap_credit THEN cap_credit ELSE AMT_CREDIT END AS AMT_CREDIT,
        CASE WHEN AMT_ANNUITY > cap_annuity THEN cap_annuity ELSE AMT_ANNUITY END AS AMT_ANNUITY
    ),
    CAST(coalesce(a.DAYS_EMPLOYED = 365243, false) AS BIGINT) AS FLAG_UNEMPLOYED
    FROM application_train a, caps
),
kept AS (
    SELECT * FROM prepared
    QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY _row_order) = 1
)
SELECT * EXCLUDE (_row_order) REPLACE (
        coalesce(SK_ID_CURR, 0) AS SK_ID_CURR,
        coalesce(CNT_CHILDREN, 0) AS CNT_CHILDREN,
        coalesce(AMT_INCOME_TOTAL, 0) AS AMT_INCOME_TOTAL,
        coalesce(AMT_CREDIT, 0) AS AMT_CREDIT,
        coalesce(AMT_ANNUITY, 0) AS AMT_ANNUITY,
        coalesce(AMT_GOODS_PRICE, 0) AS AMT_GOODS_PRICE,
        coalesce(REGION_POPULATION_RELATIVE, 0) AS REGION_POPULATION_RELATIVE,
        coalesce(DAYS_BIRTH, 0) AS DAYS_BIRTH,
        coalesce(DAYS_EMPLOYED, 0) AS DAYS_EMPLOYED,
        coalesce(DAYS_REGISTRATION, 0) AS DAYS_REGISTRATION,
        coalesce(DAYS_ID_PUBLISH, 0) AS DAYS_ID_PUBLISH,
        coalesce(OWN_CAR_AGE, 0) AS OWN_CAR_AGE,
        coalesce(FLAG_MOBIL, 0) AS FLAG_MOBIL,
        coalesce(FLAG_EMP_PHONE, 0) AS FLAG_EMP_PHONE,
        coalesce(FLAG_WORK_PHONE, 0) AS FLAG_WORK_PHONE,
        coalesce(FLAG_PHONE, 0) AS FLAG_PHONE,
        coalesce(FLAG_EMAIL, 0) AS FLAG_EMAIL,
        coalesce(CNT_FAM_MEMBERS, 0) AS CNT_FAM_MEMBERS,
        coalesce(REGION_RATING_CLIENT, 0) AS REGION_RATING_CLIENT,
        coalesce(HOUR_APPR_PROCESS_START, 0) AS HOUR_APPR_PROCESS_START,
        coalesce(EXT_SOURCE_1, 0) AS EXT_SOURCE_1,
        coalesce(EXT_SOURCE_2, 0) AS EXT_SOURCE_2,
        coalesce(EXT_SOURCE_3, 0) AS EXT_SOURCE_3,
        coalesce(APARTMENTS_AVG, 0) AS APARTMENTS_AVG,
        coalesce(BASEMENTAREA_AVG, 0) AS BASEMENTAREA_AVG,
        coalesce(YEARS_BUILD_AVG, 0) AS YEARS_BUILD_AVG,
        coalesce(LIVINGAREA_AVG, 0) AS LIVINGAREA_AVG,
        coalesce(TOTALAREA_MODE, 0) AS TOTALAREA_MODE,
        coalesce(OBS_30_CNT_SOCIAL_CIRCLE, 0) AS OBS_30_CNT_SOCIAL_CIRCLE,
        coalesce(DEF_30_CNT_SOCIAL_CIRCLE, 0) AS DEF_30_CNT_SOCIAL_CIRCLE,
        coalesce(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE,
        coalesce(FLAG_DOCUMENT_3, 0) AS FLAG_DOCUMENT_3,
        coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, 0) AS AMT_REQ_CREDIT_BUREAU_YEAR
)
FROM kept
),
c_application_test AS (
WITH caps AS (
    SELECT quantile_cont(AMT_INCOME_TOTAL, 0.99) AS cap_income,
           quantile_cont(AMT_CREDIT, 0.99) AS cap_credit,
           quantile_cont(AMT_ANNUITY, 0.99) AS cap_annuity
    FROM application_train
),
prepared AS (
    SELECT a.* REPLACE (
        coalesce(CODE_GENDER, 'XNA') AS CODE_GENDER,
        CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
        CASE WHEN AMT_INCOME_TOTAL > cap_income THEN cap_income ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
        CASE WHEN AMT_CREDIT > cap_credit THEN cap_credit ELSE AMT_CREDIT END AS AMT_CREDIT,
        CASE WHEN AMT_ANNUITY > cap_annuity THEN cap_annuity ELSE AMT_ANNUITY END AS AMT_ANNUITY
    ),
    CAST(coalesce(a.DAYS_EMPLOYED = 365243, false) AS BIGINT) AS FLAG_UNEMPLOYED
    FROM application_test a, caps
),
kept AS (
    SELECT * FROM prepared
    QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY _row_order) = 1
)
SELECT * EXCLUDE (_row_order) REPLACE (
        coalesce(SK_ID_CURR, 0) AS SK_ID_CURR,
        coalesce(CNT_CHILDREN, 0) AS CNT_CHILDREN,
        coalesce(AMT_INCOME_TOTAL, 0) AS AMT_INCOME_TOTAL,
        coalesce(AMT_CREDIT, 0) AS AMT_CREDIT,
        coalesce(AMT_ANNUITY, 0) AS AMT_ANNUITY,
        coalesce(AMT_GOODS_PRICE, 0) AS AMT_GOODS_PRICE,
        coalesce(REGION_POPULATION_RELATIVE, 0) AS REGION_POPULATION_RELATIVE,
        coalesce(DAYS_BIRTH, 0) AS DAYS_BIRTH,
        coalesce(DAYS_EMPLOYED, 0) AS DAYS_EMPLOYED,
        coalesce(DAYS_REGISTRATION, 0) AS DAYS_REGISTRATION,
        coalesce(DAYS_ID_PUBLISH, 0) AS DAYS_ID_PUBLISH,
        coalesce(OWN_CAR_AGE, 0) AS OWN_CAR_AGE,
        coalesce(FLAG_MOBIL, 0) AS FLAG_MOBIL,
        coalesce(FLAG_EMP_PHONE, 0) AS FLAG_EMP_PHONE,
        coalesce(FLAG_WORK_PHONE, 0) AS FLAG_WORK_PHONE,
        coalesce(FLAG_PHONE, 0) AS FLAG_PHONE,
        coalesce(FLAG_EMAIL, 0) AS FLAG_EMAIL,
        coalesce(CNT_FAM_MEMBERS, 0) AS CNT_FAM_MEMBERS,
        coalesce(REGION_RATING_CLIENT, 0) AS REGION_RATING_CLIENT,
        coalesce(HOUR_APPR_PROCESS_START, 0) AS HOUR_APPR_PROCESS_START,
        coalesce(EXT_SOURCE_1, 0) AS EXT_SOURCE_1,
        coalesce(EXT_SOURCE_2, 0) AS EXT_SOURCE_2,
        coalesce(EXT_SOURCE_3, 0) AS EXT_SOURCE_3,
        coalesce(APARTMENTS_AVG, 0) AS APARTMENTS_AVG,
        coalesce(BASEMENTAREA_AVG, 0) AS BASEMENTAREA_AVG,
        coalesce(YEARS_BUILD_AVG, 0) AS YEARS_BUILD_AVG,
        coalesce(LIVINGAREA_AVG, 0) AS LIVINGAREA_AVG,
        coalesce(TOTALAREA_MODE, 0) AS TOTALAREA_MODE,
        coalesce(OBS_30_CNT_SOCIAL_CIRCLE, 0) AS OBS_30_CNT_SOCIAL_CIRCLE,
        coalesce(DEF_30_CNT_SOCIAL_CIRCLE, 0) AS DEF_30_CNT_SOCIAL_CIRCLE,
        coalesce(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE,
        coalesce(FLAG_DOCUMENT_3, 0) AS FLAG_DOCUMENT_3,
        coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, 0) AS AMT_REQ_CREDIT_BUREAU_YEAR
)
FROM kept
),
c_bureau AS (
SELECT
    coalesce(SK_ID_BUREAU, 0) AS SK_ID_BUREAU,
    coalesce(SK_ID_CURR, 0) AS SK_ID_CURR,
    coalesce(CREDIT_ACTIVE, '0') AS CREDIT_ACTIVE,
    coalesce(CREDIT_CURRENCY, '0') AS CREDIT_CURRENCY,
    coalesce(DAYS_CREDIT, 0) AS DAYS_CREDIT,
    coalesce(CREDIT_DAY_OVERDUE, 0) AS CREDIT_DAY_OVERDUE,
    coalesce(DAYS_CREDIT_ENDDATE, 0) AS DAYS_CREDIT_ENDDATE,
    coalesce(DAYS_ENDDATE_FACT, 0) AS DAYS_ENDDATE_FACT,
    coalesce(AMT_CREDIT_MAX_OVERDUE, 0) AS AMT_CREDIT_MAX_OVERDUE,
    coalesce(CNT_CREDIT_PROLONG, 0) AS CNT_CREDIT_PROLONG,
    coalesce(AMT_CREDIT_SUM, 0) AS AMT_CREDIT_SUM,
    coalesce(AMT_CREDIT_SUM_DEBT, 0) AS AMT_CREDIT_SUM_DEBT,
    coalesce(AMT_CREDIT_SUM_LIMIT, 0) AS AMT_CREDIT_SUM_LIMIT,
    coalesce(AMT_CREDIT_SUM_OVERDUE, 0) AS AMT_CREDIT_SUM_OVERDUE,
    coalesce(CREDIT_TYPE, '0') AS CREDIT_TYPE,
    coalesce(DAYS_CREDIT_UPDATE, 0) AS DAYS_CREDIT_UPDATE,
    coalesce(AMT_ANNUITY, 0) AS AMT_ANNUITY
FROM bureau
),
c_bureau_balance AS (
SELECT SK_ID_BUREAU, MONTHS_BALANCE,
       CASE WHEN STATUS IN ('C', 'X', '0', '1', '2', '3', '4', '5') THEN STATUS ELSE 'X' END AS STATUS
FROM bureau_balance
),
key_check AS (
SELECT 'application_train' AS table_name, SK_ID_CURR AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_CURR IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM c_application_train GROUP BY SK_ID_CURR HAVING SK_ID_CURR IS NULL OR count(*) > 1
UNION ALL
SELECT 'application_test' AS table_name, SK_ID_CURR AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_CURR IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM c_application_test GROUP BY SK_ID_CURR HAVING SK_ID_CURR IS NULL OR count(*) > 1
UNION ALL
SELECT 'bureau' AS table_name, SK_ID_BUREAU AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_BUREAU IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM c_bureau GROUP BY SK_ID_BUREAU HAVING SK_ID_BUREAU IS NULL OR count(*) > 1
UNION ALL
SELECT 'bureau_balance' AS table_name, SK_ID_BUREAU AS key_1, MONTHS_BALANCE AS key_2, count(*) AS n_rows, CASE WHEN SK_ID_BUREAU IS NULL OR MONTHS_BALANCE IS NULL THEN 'missing' ELSE 'duplicate' END AS reason FROM c_bureau_balance GROUP BY SK_ID_BUREAU, MONTHS_BALANCE HAVING SK_ID_BUREAU IS NULL OR MONTHS_BALANCE IS NULL OR count(*) > 1
),
counts AS (
SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train) AS rows_raw,
       (SELECT count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) FROM application_train) AS rows_clean
UNION ALL SELECT 'application_test', (SELECT count(*) FROM application_test),
       (SELECT count(DISTINCT SK_ID_CURR) + max(CASE WHEN SK_ID_CURR IS NULL THEN 1 ELSE 0 END) FROM application_test)
UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau), (SELECT count(*) FROM bureau)
UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance), (SELECT count(*) FROM bureau_balance)
)
SELECT c.table_name, c.rows_raw, c.rows_clean, c.rows_clean AS rows_loaded,
       (SELECT count(*) FROM suite s WHERE s.table_name = c.table_name AND s.severity = 'warning') AS n_quality_warnings,
       (SELECT count(*) FROM key_check k WHERE k.table_name = c.table_name) AS n_key_violations
FROM counts c
