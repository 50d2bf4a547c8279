, by_day AS (
    SELECT CAST(d.day AS DATE) AS day, coalesce(sum(f.total_price), 0) AS revenue
    FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS day FROM facts) d LEFT JOIN facts f ON f.sale_date = d.day GROUP BY d.day
),
around AS (SELECT a.day, CAST(b.revenue AS DOUBLE) AS revenue FROM by_day a JOIN by_day b ON abs(a.day - b.day) IN (7, 14, 21)),
guess AS (SELECT day, median(revenue) AS expected FROM around GROUP BY day HAVING count(*) >= 3),
near AS (SELECT day, median(abs(revenue - expected)) AS distance FROM around JOIN guess USING (day) GROUP BY day),
far AS (SELECT median(abs(CAST(revenue AS DOUBLE) - expected)) AS distance FROM by_day JOIN guess USING (day)),
judged AS (SELECT day, revenue, expected, greatest(n.distance, (SELECT distance FROM far)) AS spread FROM by_day LEFT JOIN guess USING (day) LEFT JOIN near n USING (day))
SELECT day, revenue, expected, CASE WHEN expected IS NOT NULL THEN spread END AS spread,
       CASE WHEN CAST(revenue AS DOUBLE) - expected > 5 * spread THEN 'spike' WHEN expected - CAST(revenue AS DOUBLE) > 5 * spread THEN 'drop' END AS anomaly
FROM judged ORDER BY day
