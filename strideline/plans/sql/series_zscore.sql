SELECT team_id, date_id,
  CASE WHEN stddev_samp(total_player_load) OVER (PARTITION BY team_id) <> 0
       THEN (total_player_load - avg(total_player_load) OVER (PARTITION BY team_id)) / stddev_samp(total_player_load) OVER (PARTITION BY team_id) END AS z
FROM team_series
