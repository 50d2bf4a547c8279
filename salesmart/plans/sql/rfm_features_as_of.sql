SELECT customer_id,
       CAST(date_diff('day', max(sale_date), DATE '2025-07-01') AS INTEGER) AS recency,
       count(*) AS frequency, sum(total_price) AS monetary
FROM facts WHERE sale_date <= DATE '2025-06-30' GROUP BY customer_id
