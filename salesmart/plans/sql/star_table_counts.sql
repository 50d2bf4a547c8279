SELECT table_name, rows, columns FROM (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows, 7 AS columns
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products), 4
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM facts), 6)
