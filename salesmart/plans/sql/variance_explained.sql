SELECT w.within_ss, t.total_ss,
       CASE WHEN t.total_ss <> 0 THEN 1 - w.within_ss / t.total_ss END AS variance_explained
FROM (SELECT sum(m) AS within_ss FROM (SELECT min(d2) AS m FROM distances GROUP BY customer_id)) w,
     (SELECT var_pop(recency_z) * count(*) + var_pop(frequency_z) * count(*) + var_pop(monetary_z) * count(*) AS total_ss FROM rfm_z) t
