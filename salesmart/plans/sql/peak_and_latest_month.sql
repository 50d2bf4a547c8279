SELECT t.month, strftime(t.month, '%b %Y') AS label, t.revenue,
       '$' || format('{:,.2f}', CAST((2 * CAST((t.revenue) * 10000 AS HUGEINT) + 100000000) // (2 * 100000000) AS DOUBLE) / 100) || 'M' AS value_label,
       t.month = x.peak AS is_peak, t.month = x.latest AS is_latest
FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_price) AS revenue FROM facts GROUP BY 1) t,
     (SELECT first(month ORDER BY revenue DESC, month) AS peak, max(month) AS latest FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_price) AS revenue FROM facts GROUP BY 1)) x
WHERE t.month = x.peak OR t.month = x.latest
ORDER BY t.month
