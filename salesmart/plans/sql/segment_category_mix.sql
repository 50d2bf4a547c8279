SELECT x.segment, x.category, x.revenue, x.units, x.buyers,
       CAST((20000 * CAST((x.revenue) * 10000 AS HUGEINT) + CAST(nullif(sum(x.revenue) OVER (PARTITION BY x.segment), 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif(sum(x.revenue) OVER (PARTITION BY x.segment), 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS share_of_segment
FROM (
  SELECT l.segment, p.category, sum(f.total_price) AS revenue, CAST(sum(f.units_sold) AS BIGINT) AS units,
         count(DISTINCT f.customer_id) AS buyers
  FROM facts f JOIN labelled l ON f.customer_id = l.customer_id JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY l.segment, p.category) x
ORDER BY x.segment, x.revenue DESC, x.category
