, versions AS (
    SELECT t.sale_id, t.ingested_at, CAST(date_trunc('month', greatest(d.sale_date, c.joined_date)) AS DATE) AS month,
           CAST(CAST(trunc(coalesce(CASE WHEN isnan(t.units_sold) THEN NULL ELSE t.units_sold END, (SELECT median_units FROM units_median))) AS INTEGER) * p.price AS DECIMAL(18,4)) AS total_price
    FROM (SELECT DISTINCT sale_id, ingested_at, customer_id, product_id, units_sold FROM transaction_feed) t
    JOIN parsed_dates d ON t.sale_id = d.sale_id AND t.ingested_at = d.ingested_at AND d.sale_date IS NOT NULL
    LEFT JOIN dim_customers c ON t.customer_id = c.customer_id
    LEFT JOIN prod_conf p ON t.product_id = p.product_id
    WHERE c.customer_id IS NOT NULL AND p.product_id IS NOT NULL
),
closes AS (SELECT DISTINCT month, month + INTERVAL 1 MONTH AS closed_at FROM versions),
-- Every month replayed by itself: the latest arrival of each sale by its close, if that is a fact of the month.
reported AS (
    SELECT v.month, v.sale_id, v.total_price
    FROM (SELECT closed_at, month, sale_id, max(ingested_at) AS ingested_at FROM closes JOIN transaction_feed ON ingested_at < closed_at GROUP BY ALL) latest
    JOIN versions v USING (sale_id, ingested_at, month)
),
now AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_id, total_price FROM facts),
totals AS (
    SELECT coalesce(r.month, n.month) AS month, coalesce(sum(r.total_price), 0) AS reported_revenue, coalesce(sum(n.total_price), 0) AS current_revenue,
           coalesce(sum(n.total_price) FILTER (WHERE r.sale_id IS NULL), 0) AS late_revenue
    FROM reported r FULL JOIN now n ON r.month = n.month AND r.sale_id = n.sale_id GROUP BY 1
)
SELECT *, current_revenue - reported_revenue AS revision,
       100 * CAST(current_revenue - reported_revenue AS DOUBLE) / nullif(CAST(reported_revenue AS DOUBLE), 0) AS revision_percentage
FROM totals ORDER BY month
