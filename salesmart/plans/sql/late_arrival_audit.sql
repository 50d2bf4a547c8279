SELECT strftime(ingested_at, '%Y-%m') AS arrival_month, count(*) AS records,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(ingested_at AS DATE)) > 7) AS late_records,
       CAST(max(date_diff('day', sale_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM parsed_dates WHERE sale_date IS NOT NULL
GROUP BY arrival_month ORDER BY arrival_month
