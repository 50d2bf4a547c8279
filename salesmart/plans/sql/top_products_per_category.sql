SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, revenue, units FROM (
  SELECT p.category, p.product_id, p.product_name, a.revenue, a.units,
         row_number() OVER (PARTITION BY p.category ORDER BY a.revenue DESC, p.product_id) AS rnk
  FROM (SELECT product_id, sum(total_price) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units FROM facts GROUP BY product_id) a
  JOIN dim_products p ON a.product_id = p.product_id)
WHERE rnk <= 3 ORDER BY category, rank
