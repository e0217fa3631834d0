SELECT team_id, date_id,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS mean_14,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING) AS mean_21,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28
FROM team_series
