SELECT customer_id, customer_name, email, segment, joined_date,
       CAST(NULL AS DOUBLE) AS pca_1, CAST(NULL AS DOUBLE) AS pca_2 FROM dim_customers
