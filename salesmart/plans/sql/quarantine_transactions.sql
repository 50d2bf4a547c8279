SELECT sale_id, customer_id, product_id, sale_date_text, reason FROM checked WHERE reason IS NOT NULL
