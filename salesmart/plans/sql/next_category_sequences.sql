, days AS (SELECT DISTINCT customer_id, category, sale_date FROM facts JOIN dim_products USING (product_id)),
one AS (SELECT category, count(DISTINCT customer_id) AS buyers FROM days GROUP BY category),
two AS (
    SELECT a.category AS c1, b.category AS c2, count(DISTINCT a.customer_id) AS buyers
    FROM days a JOIN days b ON a.customer_id = b.customer_id AND a.sale_date < b.sale_date GROUP BY ALL
),
ends AS (SELECT customer_id, category, min(sale_date) AS first_day, max(sale_date) AS last_day FROM days GROUP BY ALL),
three AS (
    SELECT a.category AS c1, b.category AS c2, c.category AS c3, count(DISTINCT a.customer_id) AS buyers
    FROM ends a JOIN days b ON a.customer_id = b.customer_id AND a.first_day < b.sale_date
    JOIN ends c ON c.customer_id = b.customer_id AND b.sale_date < c.last_day GROUP BY ALL
),
steps AS (
    SELECT [c1] AS history, c2 AS next_category, two.buyers, two.buyers / one.buyers AS confidence FROM two JOIN one ON c1 = category
    UNION ALL
    SELECT [three.c1, three.c2], c3, three.buyers, three.buyers / two.buyers FROM three JOIN two ON three.c1 = two.c1 AND three.c2 = two.c2
)
SELECT * FROM steps WHERE buyers * 100 >= 25 * (SELECT count(DISTINCT customer_id) FROM facts)
