SELECT sale_id, customer_id, product_id,
       CASE WHEN nc AND np THEN 'both' WHEN nc THEN 'customer' ELSE 'product' END AS missing
FROM (
  SELECT sale_id, customer_id, product_id,
         customer_id NOT IN (SELECT customer_id FROM customer_feed) AS nc,
         product_id NOT IN (SELECT product_id FROM product_feed) AS np
  FROM cur)
WHERE nc OR np
