SELECT customer_id, recency_z, frequency_z, monetary_z FROM rfm_z
