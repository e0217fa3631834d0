SELECT team_id, fetch_date, count(*) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT team_id, DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS fetch_date,
             (DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER)) - date_id AS delay
      FROM accepted)
WHERE delay > 5 GROUP BY team_id, fetch_date
