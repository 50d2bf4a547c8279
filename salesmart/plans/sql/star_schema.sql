-- The cleaned star schema rebuilt in plain SQL (DuckDB dialect) from the raw feeds, as an
-- independent statement of what the load computes.  Queries append their SELECT to these CTEs.
-- White space is the class Python's str.strip() removes; money ratios are rounded half up with
-- exact integer arithmetic on values scaled by 10^4.
WITH
cur AS (
    SELECT sale_id, customer_id, product_id,
           CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END AS units_sold,
           total_price, sale_date, ingested_at
    FROM transaction_feed
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
),
cur_versions AS (
    SELECT sale_id, count(DISTINCT ingested_at) AS versions FROM transaction_feed GROUP BY sale_id
),
cust_latest AS (
    SELECT customer_id, customer_name, email, segment, joined_date
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
),
cust_step AS (
    SELECT customer_id,
           regexp_replace(
               regexp_replace(nfc_normalize(customer_name),
                   '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
               '[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS customer_name,
           nullif(lower(regexp_replace(nfc_normalize(email),
                   '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS supplied_email,
           coalesce(nullif(segment, ''), 'Unsegmented') AS segment,
           regexp_extract(regexp_replace(joined_date,
                   '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
               '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1) AS joined_day
    FROM cust_latest
),
cust_tidy AS (
    SELECT customer_id, customer_name,
           coalesce(supplied_email,
                    CASE WHEN customer_name <> '' THEN replace(lower(customer_name), ' ', '.') || '@example.com' END) AS email,
           segment,
           CASE WHEN joined_day <> '' AND substr(joined_day, 1, 4) <> '0000'
                THEN CAST(try_strptime(replace(joined_day, '/', '-'), '%Y-%m-%d') AS DATE) END AS joined_date
    FROM cust_step
),
cust_early AS (
    SELECT *,
           CASE WHEN coalesce(customer_name, '') = '' THEN 'missing_name'
                WHEN joined_date IS NULL THEN 'bad_join_date' END AS early_problem
    FROM cust_tidy
),
shared_email AS (
    SELECT email, count(*) AS holders FROM cust_early WHERE early_problem IS NULL
    GROUP BY email HAVING count(*) > 1
),
cust_conf AS (
    SELECT c.customer_id, c.customer_name, c.email, c.segment, c.joined_date,
           coalesce(c.early_problem, CASE WHEN s.email IS NOT NULL THEN 'duplicate_email' END) AS problem
    FROM cust_early c LEFT JOIN shared_email s ON c.email = s.email AND c.early_problem IS NULL
),
dim_customers AS (
    SELECT customer_id, customer_name, email, segment, joined_date FROM cust_conf WHERE problem IS NULL
),
prod_distinct AS (
    SELECT product_id, item_name, category,
           CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY item_name) = 1
),
cat_fill AS (
    SELECT category,
           count(price) AS known_products,
           CAST(((20000 * CAST(sum(CAST(price AS DECIMAL(18,4))) * 10000 AS HUGEINT) + CAST(count(price) AS HUGEINT) * 10000)
                 // (2 * CAST(nullif(count(price), 0) AS HUGEINT) * 10000)) / 10000 AS DECIMAL(18,4)) AS fill_price,
           count(*) FILTER (WHERE price IS NULL) AS filled_products
    FROM prod_distinct GROUP BY category
),
prod_conf AS (
    SELECT p.product_id,
           p.category || ' ' || regexp_replace(p.item_name,
                   '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS product_name,
           p.category,
           coalesce(CAST(p.price AS DECIMAL(18,4)), f.fill_price) AS price,
           p.price IS NULL AS price_imputed
    FROM prod_distinct p LEFT JOIN cat_fill f ON p.category = f.category
),
dim_products AS (
    SELECT product_id, product_name, category, price FROM prod_conf
),
parsed AS (
    SELECT *,
           regexp_extract(regexp_replace(sale_date,
                   '^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
               '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1) AS sale_day
    FROM transaction_feed
),
parsed_dates AS (
    SELECT DISTINCT sale_id, ingested_at,
           CASE WHEN sale_day <> '' AND substr(sale_day, 1, 4) <> '0000'
                THEN CAST(try_strptime(replace(sale_day, '/', '-'), '%Y-%m-%d') AS DATE) END AS sale_date
    FROM parsed
),
units_median AS (
    SELECT median(units_sold) AS median_units,
           CAST(trunc(median(units_sold)) AS INTEGER) AS fill_units,
           count(*) FILTER (WHERE units_sold IS NULL) AS rows_filled
    FROM cur
),
checked AS (
    SELECT s.sale_id, s.customer_id, s.product_id, s.units_sold, s.total_price AS stale_total,
           s.sale_date AS sale_date_text, d.sale_date AS parsed_date, c.joined_date,
           p.price, p.price_imputed,
           CASE WHEN d.sale_date IS NULL THEN 'bad_date'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN p.product_id IS NULL THEN 'unknown_product' END AS reason
    FROM cur s
    JOIN parsed_dates d ON s.sale_id = d.sale_id AND s.ingested_at = d.ingested_at
    LEFT JOIN dim_customers c ON s.customer_id = c.customer_id
    LEFT JOIN prod_conf p ON s.product_id = p.product_id
),
sales AS (
    SELECT sale_id, customer_id, product_id,
           CAST(trunc(coalesce(units_sold, (SELECT median_units FROM units_median))) AS INTEGER) AS units_sold,
           parsed_date, joined_date, price, price_imputed, stale_total, units_sold IS NULL AS units_imputed
    FROM checked WHERE reason IS NULL
),
facts AS (
    SELECT sale_id, customer_id, product_id, units_sold,
           CAST(units_sold * price AS DECIMAL(18,4)) AS total_price,
           CASE WHEN parsed_date < joined_date THEN joined_date ELSE parsed_date END AS sale_date
    FROM sales
),
rfm AS (
    SELECT customer_id,
           CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM facts) + INTERVAL 1 DAY) AS INTEGER) AS recency,
           count(*) AS frequency,
           sum(total_price) AS monetary
    FROM facts GROUP BY customer_id
),
rfm_moments AS (
    SELECT avg(recency) AS mr, stddev_pop(recency) AS sr,
           avg(frequency) AS mf, stddev_pop(frequency) AS sf,
           avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS sm
    FROM rfm
),
rfm_z AS (
    SELECT customer_id,
           CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0 END AS recency_z,
           CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0 END AS frequency_z,
           CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm ELSE 0 END AS monetary_z
    FROM rfm, rfm_moments
),
distances AS (
    SELECT z.customer_id, c.cluster_id,
           (z.recency_z - c.recency) * (z.recency_z - c.recency)
         + (z.frequency_z - c.frequency) * (z.frequency_z - c.frequency)
         + (z.monetary_z - c.monetary) * (z.monetary_z - c.monetary) AS d2
    FROM rfm_z z, rfm_centres c
),
assigned AS (
    SELECT customer_id, first(cluster_id ORDER BY d2, cluster_id) AS cluster_id, sqrt(min(d2)) AS distance
    FROM distances GROUP BY customer_id
),
profile AS (
    SELECT a.cluster_id, count(*) AS customers,
           avg(CAST(r.recency AS DOUBLE)) AS mean_recency,
           avg(CAST(r.frequency AS DOUBLE)) AS mean_frequency,
           avg(CAST(r.monetary AS DOUBLE)) AS mean_monetary
    FROM assigned a JOIN rfm r ON a.customer_id = r.customer_id GROUP BY a.cluster_id
),
role_vip AS (SELECT first(cluster_id ORDER BY mean_monetary DESC, cluster_id DESC) AS cid FROM profile),
role_risk AS (SELECT first(cluster_id ORDER BY mean_recency DESC, cluster_id DESC) AS cid FROM profile),
role_rest AS (
    SELECT cluster_id, row_number() OVER (ORDER BY mean_monetary DESC, cluster_id DESC) AS pos
    FROM profile
    WHERE cluster_id NOT IN (SELECT cid FROM role_vip) AND cluster_id NOT IN (SELECT cid FROM role_risk)
),
personas AS (
    SELECT cid AS cluster_id, 'VIP Champions' AS segment FROM role_vip
    UNION ALL SELECT cid, 'At Risk / Hibernating' FROM role_risk
    UNION ALL SELECT cluster_id, CASE WHEN pos = 1 THEN 'Loyal Customers' ELSE 'New Customers' END FROM role_rest
),
labelled AS (
    SELECT a.customer_id, a.cluster_id, p.segment FROM assigned a JOIN personas p ON a.cluster_id = p.cluster_id
),
customers_wb AS (
    SELECT c.customer_id, c.customer_name, c.email, coalesce(l.segment, c.segment) AS segment, c.joined_date
    FROM dim_customers c LEFT JOIN labelled l ON c.customer_id = l.customer_id
)
