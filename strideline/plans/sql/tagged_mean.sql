SELECT team_id, athlete_id, date_id, tag,
  avg(total_player_load) OVER (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS tagged_mean_14,
  avg(total_player_load) OVER (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING) AS tagged_mean_21,
  avg(total_player_load) OVER (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS tagged_mean_28
FROM series WHERE tag IS NOT NULL
