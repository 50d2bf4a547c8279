SELECT segment, count(*) AS customers FROM labelled GROUP BY segment ORDER BY customers DESC, segment
