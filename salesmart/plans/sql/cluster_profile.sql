SELECT cluster_id, customers, mean_recency, mean_frequency, mean_monetary FROM profile
