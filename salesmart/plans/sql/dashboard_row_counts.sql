SELECT dataset, rows FROM (
  SELECT 'kpi_summary' AS dataset, CAST(1 AS BIGINT) AS rows
  UNION ALL SELECT 'segment_scatter', (SELECT count(*) FROM dim_customers)
  UNION ALL SELECT 'monthly_trend', (SELECT count(DISTINCT date_trunc('month', sale_date)) FROM facts)
  UNION ALL SELECT 'category_revenue', (SELECT count(DISTINCT p.category) FROM facts f JOIN dim_products p ON f.product_id = p.product_id)
  UNION ALL SELECT 'peak_and_latest_month', (SELECT CASE WHEN first(month ORDER BY revenue DESC, month) = max(month) THEN 1 ELSE 2 END FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_price) AS revenue FROM facts GROUP BY 1))
  UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
  UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM facts))
