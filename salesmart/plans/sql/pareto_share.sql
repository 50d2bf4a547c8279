SELECT tier, segment, count(*) AS customers, sum(spend) AS revenue,
       CAST((20000 * CAST((sum(spend)) * 10000 AS HUGEINT) + CAST(nullif((SELECT sum(total_price) FROM facts), 0) * 10000 AS HUGEINT)) // (2 * CAST(nullif((SELECT sum(total_price) FROM facts), 0) * 10000 AS HUGEINT)) AS DOUBLE) / 100 AS revenue_share_percentage
FROM (
  SELECT c.segment, coalesce(a.spent, 0) AS spend,
         CASE WHEN row_number() OVER (ORDER BY coalesce(a.spent, 0) DESC, c.customer_id)
                   <= floor(0.2 * (SELECT count(*) FROM customers_wb)) THEN 'top' ELSE 'rest' END AS tier
  FROM customers_wb c LEFT JOIN (SELECT customer_id, sum(total_price) AS spent FROM facts GROUP BY customer_id) a
    ON c.customer_id = a.customer_id)
GROUP BY tier, segment
ORDER BY CASE WHEN tier = 'top' THEN 0 ELSE 1 END, revenue DESC, segment
