SELECT team_id, date_id, rows FROM (SELECT team_id, date_id, count(*) AS rows FROM daily GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY date_id DESC) <= 10
