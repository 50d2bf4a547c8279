SELECT category, known_products, fill_price, filled_products FROM cat_fill
