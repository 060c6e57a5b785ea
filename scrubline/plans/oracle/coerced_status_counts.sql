-- Statuses the cleaning replaces: missing ones and present ones off the list.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE STATUS IS NULL) AS n_missing,
       count(*) FILTER (WHERE STATUS IS NOT NULL AND STATUS NOT IN ('C', 'X', '0', '1', '2', '3', '4', '5')) AS n_invalid_present,
       count(*) FILTER (WHERE STATUS IS NULL OR STATUS NOT IN ('C', 'X', '0', '1', '2', '3', '4', '5')) AS n_replaced
FROM bureau_balance
