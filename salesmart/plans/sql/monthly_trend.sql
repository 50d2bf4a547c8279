SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_price) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units, strftime(CAST(date_trunc('month', sale_date) AS DATE), '%b %Y') AS label
FROM facts GROUP BY month ORDER BY month
