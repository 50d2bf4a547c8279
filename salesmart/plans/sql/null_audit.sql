SELECT 'customer_feed' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'customer_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_name IS NULL) AS missing FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS missing FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'segment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE segment IS NULL) AS missing FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'joined_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE joined_date IS NULL) AS missing FROM customer_feed
UNION ALL SELECT 'customer_feed' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS missing FROM customer_feed
UNION ALL SELECT 'product_feed' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS missing FROM product_feed
UNION ALL SELECT 'product_feed' AS table_name, 'item_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE item_name IS NULL) AS missing FROM product_feed
UNION ALL SELECT 'product_feed' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS missing FROM product_feed
UNION ALL SELECT 'product_feed' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS missing FROM product_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'sale_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_id IS NULL) AS missing FROM transaction_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM transaction_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS missing FROM transaction_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'units_sold' AS column_name, count(*) AS rows, count(*) FILTER (WHERE units_sold IS NULL OR isnan(units_sold)) AS missing FROM transaction_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'total_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_price IS NULL OR isnan(total_price)) AS missing FROM transaction_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'sale_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sale_date IS NULL) AS missing FROM transaction_feed
UNION ALL SELECT 'transaction_feed' AS table_name, 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS missing FROM transaction_feed
