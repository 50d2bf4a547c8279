SELECT customer_id, customer_name, email, segment, joined_date, problem FROM cust_conf
