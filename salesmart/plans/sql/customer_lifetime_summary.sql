SELECT a.customer_id, a.first_sale, a.last_sale, a.orders, a.units, a.spent, a.distinct_products,
       a.active_months, CAST(date_diff('day', c.joined_date, a.first_sale) AS INTEGER) AS days_to_first_sale
FROM (
  SELECT customer_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS orders,
         CAST(sum(units_sold) AS BIGINT) AS units, sum(total_price) AS spent,
         count(DISTINCT product_id) AS distinct_products, count(DISTINCT strftime(sale_date, '%Y-%m')) AS active_months
  FROM facts GROUP BY customer_id) a
LEFT JOIN dim_customers c ON a.customer_id = c.customer_id
