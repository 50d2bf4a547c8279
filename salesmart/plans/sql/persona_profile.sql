SELECT l.segment, count(*) AS customers,
       avg(CAST(r.recency AS DOUBLE)) AS mean_recency, avg(CAST(r.frequency AS DOUBLE)) AS mean_frequency,
       avg(CAST(r.monetary AS DOUBLE)) AS mean_monetary
FROM labelled l JOIN rfm r ON l.customer_id = r.customer_id
GROUP BY l.segment ORDER BY mean_monetary DESC, l.segment
