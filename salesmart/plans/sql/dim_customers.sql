SELECT customer_id, customer_name, email, segment, joined_date FROM dim_customers
