SELECT sale_id, ingested_at, sale_date FROM parsed_dates
