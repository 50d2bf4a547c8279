SELECT p.product_id, p.product_name, p.category, p.price AS unit_price,
       CAST(a.units AS BIGINT) AS total_units_sold, CAST(round(a.revenue, 2) AS DOUBLE) AS total_revenue
FROM dim_products p
LEFT JOIN (SELECT product_id, sum(units_sold) AS units, sum(total_price) AS revenue FROM facts GROUP BY product_id) a
  ON p.product_id = a.product_id
ORDER BY total_units_sold DESC NULLS LAST, p.product_id
