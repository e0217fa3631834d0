SELECT team_id, max(date_id) AS latest_date, CAST(max(date_id) - INTERVAL 5 DAY AS DATE) AS cutoff FROM daily GROUP BY team_id
