SELECT strftime(joined_date, '%Y-%m') AS join_month, segment, count(*) AS cohort_size
FROM customers_wb GROUP BY join_month, segment ORDER BY join_month, cohort_size DESC, segment
