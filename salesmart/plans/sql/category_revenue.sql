SELECT p.category, sum(f.total_price) AS revenue, '$' || format('{:,.1f}', CAST((2 * CAST((sum(f.total_price)) * 10000 AS HUGEINT) + 1000000000) // (2 * 1000000000) AS DOUBLE) / 10) || 'M' AS label
FROM facts f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category ORDER BY revenue DESC, p.category
