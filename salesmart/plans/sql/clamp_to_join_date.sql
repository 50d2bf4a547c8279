SELECT sale_id, customer_id, parsed_date AS original_date, joined_date,
       CASE WHEN parsed_date < joined_date THEN joined_date ELSE parsed_date END AS sale_date,
       parsed_date < joined_date AS moved
FROM checked WHERE parsed_date IS NOT NULL AND joined_date IS NOT NULL
