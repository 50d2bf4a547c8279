SELECT c.sale_id, c.customer_id, c.product_id, c.units_sold, c.total_price, c.sale_date, c.ingested_at, v.versions
FROM cur c JOIN cur_versions v ON c.sale_id = v.sale_id
