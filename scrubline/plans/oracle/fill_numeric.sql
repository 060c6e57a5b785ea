-- Numeric gaps of raw training rows set to 0, the label excepted.
SELECT * REPLACE (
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
) FROM application_train
