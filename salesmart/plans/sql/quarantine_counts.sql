SELECT reason, count(*) AS sales FROM checked WHERE reason IS NOT NULL GROUP BY reason
