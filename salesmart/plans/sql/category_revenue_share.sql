SELECT p.category, sum(f.total_price) AS total_revenue,
       CAST((20000 * CAST((sum(f.total_price)) * 10000 AS HUGEINT) + CAST(nullif((SELECT sum(total_price) FROM facts), 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif((SELECT sum(total_price) FROM facts), 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS revenue_share_percentage
FROM facts f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category ORDER BY total_revenue DESC, p.category
