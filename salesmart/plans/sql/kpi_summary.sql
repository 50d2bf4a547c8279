SELECT k.*, '$' || format('{:,.2f}', CAST(round(k.total_revenue, 2) AS DOUBLE)) AS revenue_label,
       format('{:,}', k.total_customers) AS customers_label, format('{:,}', k.total_orders) AS orders_label,
       '$' || format('{:,.2f}', k.avg_order_value) AS aov_label
FROM (
  SELECT sum(total_price) AS total_revenue, count(*) AS total_orders, CAST(sum(units_sold) AS BIGINT) AS total_units,
         (SELECT count(*) FROM dim_customers) AS total_customers, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
         CAST((200 * CAST((sum(total_price)) * 10000 AS HUGEINT) + CAST(nullif(count(*), 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif(count(*), 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS avg_order_value
  FROM facts) k
