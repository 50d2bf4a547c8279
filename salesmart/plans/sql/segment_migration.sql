SELECT d.segment AS previous_segment, w.segment AS new_segment, count(*) AS customers,
       count(*) FILTER (WHERE d.customer_id IN (SELECT customer_id FROM facts)) AS buyers
FROM dim_customers d JOIN customers_wb w ON d.customer_id = w.customer_id
GROUP BY d.segment, w.segment ORDER BY previous_segment, new_segment
