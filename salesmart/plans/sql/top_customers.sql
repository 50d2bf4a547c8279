SELECT c.customer_id, c.customer_name, c.email, c.segment, a.orders AS total_orders,
       CAST(a.units AS BIGINT) AS total_units_purchased, CAST(round(a.spent, 2) AS DOUBLE) AS total_spent
FROM customers_wb c JOIN (SELECT customer_id, count(*) AS orders, sum(units_sold) AS units, sum(total_price) AS spent FROM facts GROUP BY customer_id) a ON c.customer_id = a.customer_id
ORDER BY total_spent DESC, c.customer_id LIMIT 10
