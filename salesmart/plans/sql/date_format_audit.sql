SELECT shape, padded, count(*) AS records, count(*) FILTER (WHERE parsed IS NULL) AS unparseable FROM (
  SELECT CASE WHEN t.sale_date IS NULL THEN 'null'
              WHEN regexp_full_match(t.stripped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
              WHEN regexp_full_match(t.stripped, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'date_time'
              WHEN regexp_full_match(t.stripped, '[0-9]{4}/[0-9]{2}/[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN 'slash_date'
              ELSE 'other' END AS shape,
         coalesce(t.stripped <> t.sale_date, false) AS padded,
         d.sale_date AS parsed
  FROM (SELECT DISTINCT sale_id, ingested_at, sale_date,
               regexp_replace(sale_date,
                   '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS stripped
        FROM transaction_feed) t
  JOIN parsed_dates d ON t.sale_id = d.sale_id AND t.ingested_at = d.ingested_at)
GROUP BY shape, padded ORDER BY shape, padded
