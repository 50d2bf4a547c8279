SELECT x.category, x.revenue, x.imputed_price_revenue, x.imputed_units_revenue,
       CAST((20000 * CAST((x.either_revenue) * 10000 AS HUGEINT) + CAST(nullif(x.revenue, 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif(x.revenue, 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS imputed_share_percentage
FROM (
  SELECT p.category, sum(f.total_price) AS revenue,
         coalesce(sum(f.total_price) FILTER (WHERE s.price_imputed), 0) AS imputed_price_revenue,
         coalesce(sum(f.total_price) FILTER (WHERE s.units_imputed), 0) AS imputed_units_revenue,
         coalesce(sum(f.total_price) FILTER (WHERE s.price_imputed OR s.units_imputed), 0) AS either_revenue
  FROM facts f JOIN sales s ON f.sale_id = s.sale_id JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY p.category) x
ORDER BY x.revenue DESC, x.category
