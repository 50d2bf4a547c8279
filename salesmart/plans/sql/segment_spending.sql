SELECT c.segment, count(DISTINCT c.customer_id) AS total_customers,
       CAST(round(sum(a.spent), 2) AS DOUBLE) AS total_spending,
       CAST((200 * CAST((sum(a.spent)) * 10000 AS HUGEINT) + CAST(nullif(sum(a.orders), 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif(sum(a.orders), 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS avg_sale_value,
       CAST((200 * CAST((sum(a.spent)) * 10000 AS HUGEINT) + CAST(nullif(count(DISTINCT c.customer_id), 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif(count(DISTINCT c.customer_id), 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS average_spending_per_customer
FROM customers_wb c LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(units_sold) AS units, sum(total_price) AS spent FROM facts GROUP BY customer_id) a ON c.customer_id = a.customer_id
GROUP BY c.segment ORDER BY total_spending DESC NULLS LAST, c.segment
