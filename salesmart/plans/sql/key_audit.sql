SELECT 'transaction_feed' AS table_name, 'sale_id' AS key_column, CAST(sale_id AS VARCHAR) AS key_value, count(*) AS records
FROM (SELECT DISTINCT * FROM transaction_feed) GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_feed', 'customer_id', CAST(customer_id AS VARCHAR), count(*)
FROM (SELECT DISTINCT * FROM customer_feed) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product_feed', 'product_id', CAST(product_id AS VARCHAR), count(*)
FROM (SELECT DISTINCT * FROM product_feed) GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_feed', 'email', email, holders FROM shared_email
