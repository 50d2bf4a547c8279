SELECT table_name, rows, CAST(1 AS BIGINT) AS minimum, rows >= 1 AS ok FROM (
  SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM facts))
