-- Child rows, orphan rows and orphan keys per relation.
SELECT 'bureau.SK_ID_CURR -> application_train.SK_ID_CURR' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows, count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys FROM bureau WHERE SK_ID_CURR IS NOT NULL
UNION ALL
SELECT 'bureau_balance.SK_ID_BUREAU -> bureau.SK_ID_BUREAU' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)) AS orphan_rows, count(DISTINCT SK_ID_BUREAU) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)) AS orphan_keys FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL
