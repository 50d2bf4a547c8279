SELECT customer_id, cluster_id, distance FROM assigned
