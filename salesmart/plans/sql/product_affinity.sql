, bought AS (SELECT DISTINCT customer_id, product_id FROM facts),
own AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, x.buyers, y.buyers AS other_buyers, count(*) AS common_buyers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (x.buyers * y.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN own x ON x.product_id = a.product_id JOIN own y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id, x.buyers, y.buyers
