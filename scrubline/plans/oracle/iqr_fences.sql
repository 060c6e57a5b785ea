-- Quartiles and Tukey fences (1.5 IQR) of every numeric raw column.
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
