SELECT team_id, athlete_id, CAST(date_trunc('week', date_id) AS DATE) AS week_start,
       sum(total_player_load) AS load, count(*) AS days, max(total_player_load) AS peak_load
FROM daily GROUP BY ALL
