SELECT slug, arg_max(name, seq) AS name, arg_max(name, seq) || ' AC Ratio' AS acwr_label, arg_max(name, seq) || ' 7-day Avg' AS ewma_label
FROM parameters WHERE slug IS NOT NULL GROUP BY slug
