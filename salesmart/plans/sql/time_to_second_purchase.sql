, first_days AS (SELECT customer_id, min(sale_date) AS first_day FROM facts GROUP BY customer_id),
waits AS (
    SELECT d.customer_id, min(f.sale_date) - first_day AS wait, (SELECT max(sale_date) FROM facts) - first_day AS watched
    FROM first_days d LEFT JOIN facts f ON f.customer_id = d.customer_id AND f.sale_date > first_day GROUP BY d.customer_id, first_day
),
steps AS (SELECT wait AS days, count(*) AS returned, (SELECT count(*) FROM waits o WHERE coalesce(o.wait, o.watched) >= w.wait) AS at_risk FROM waits w WHERE wait IS NOT NULL GROUP BY wait)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share FROM steps ORDER BY days
