SELECT a.anchor_date, CAST(d.d AS DATE) AS date_id
FROM (SELECT DISTINCT date_id AS anchor_date, CAST(date_trunc('month', date_id - INTERVAL 1 MONTH) AS DATE) AS m FROM daily) a,
     LATERAL (SELECT unnest(generate_series(a.m, CAST(a.m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY)) AS d) d
