SELECT strftime(f.sale_date, '%Y-%m') AS sales_month, l.segment, sum(f.total_price) AS revenue,
       count(DISTINCT f.customer_id) AS active_customers
FROM facts f JOIN labelled l ON f.customer_id = l.customer_id
GROUP BY sales_month, l.segment ORDER BY sales_month, l.segment
