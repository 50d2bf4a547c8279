SELECT x.join_month, x.sales_month,
       CAST((CAST(substr(x.sales_month, 1, 4) AS INTEGER) * 12 + CAST(substr(x.sales_month, 6, 2) AS INTEGER))
          - (CAST(substr(x.join_month, 1, 4) AS INTEGER) * 12 + CAST(substr(x.join_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_since_join,
       x.active_customers, x.revenue, s.cohort_size
FROM (
  SELECT strftime(c.joined_date, '%Y-%m') AS join_month, strftime(f.sale_date, '%Y-%m') AS sales_month,
         count(DISTINCT f.customer_id) AS active_customers, sum(f.total_price) AS revenue
  FROM facts f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY 1, 2) x
JOIN (SELECT strftime(joined_date, '%Y-%m') AS join_month, count(*) AS cohort_size FROM dim_customers GROUP BY 1) s
  ON x.join_month = s.join_month
ORDER BY x.join_month, x.sales_month
