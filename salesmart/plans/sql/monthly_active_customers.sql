SELECT strftime(sale_date, '%Y-%m') AS sales_month, count(DISTINCT customer_id) AS active_customers,
       CAST(round(sum(total_price), 2) AS DOUBLE) AS monthly_revenue, CAST(sum(units_sold) AS BIGINT) AS monthly_units_sold
FROM facts GROUP BY sales_month ORDER BY sales_month
