SELECT count(*) AS buyers, count(DISTINCT segment) AS personas,
       count(*) FILTER (WHERE segment IS NULL OR segment = '') AS unlabelled
FROM customers_wb WHERE customer_id IN (SELECT customer_id FROM facts)
