-- Child keys with no parent, per relation.
SELECT 'bureau.SK_ID_CURR -> application_train.SK_ID_CURR' AS relation, SK_ID_CURR AS child_key, count(*) AS n_rows FROM bureau WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL) GROUP BY SK_ID_CURR
UNION ALL
SELECT 'bureau_balance.SK_ID_BUREAU -> bureau.SK_ID_BUREAU' AS relation, SK_ID_BUREAU AS child_key, count(*) AS n_rows FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL) GROUP BY SK_ID_BUREAU
