-- The first two raw training rows in file order.
SELECT * FROM application_train ORDER BY _row_order LIMIT 2
