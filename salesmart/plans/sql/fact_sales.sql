SELECT sale_id, customer_id, product_id, units_sold, total_price, sale_date FROM facts
