SELECT product_id, product_name, category, price, price_imputed FROM prod_conf
