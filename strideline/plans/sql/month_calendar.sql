SELECT m.month, CAST(d.d AS DATE) AS date_id
FROM (SELECT DISTINCT CAST(date_trunc('month', date_id) AS DATE) AS month FROM daily) m,
     LATERAL (SELECT unnest(generate_series(m.month, CAST(m.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY)) AS d) d
