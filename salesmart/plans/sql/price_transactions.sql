SELECT s.sale_id, s.product_id, s.units_sold, s.price AS unit_price, f.total_price, s.stale_total
FROM sales s JOIN facts f ON s.sale_id = f.sale_id
