SELECT team_id, athlete_id, date_id,
  stddev_pop(total_player_load) OVER (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS std_7,
  stddev_pop(total_player_load) OVER (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS std_14,
  stddev_pop(total_player_load) OVER (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING) AS std_21,
  stddev_pop(total_player_load) OVER (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS std_28
FROM series
