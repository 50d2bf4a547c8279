SELECT customer_id, cluster_id, segment FROM labelled
