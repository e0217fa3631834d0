, t AS (
SELECT team_id, date_id, total_player_load AS x,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m7,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS m14,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING) AS m21,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m28,
  stddev_samp(total_player_load) OVER (PARTITION BY team_id) AS s
FROM team_series
)
SELECT team_id, date_id, CASE WHEN s <> 0 THEN (x - m7) / s END AS z_7, CASE WHEN s <> 0 THEN (x - m14) / s END AS z_14,
  CASE WHEN s <> 0 THEN (x - m21) / s END AS z_21, CASE WHEN s <> 0 THEN (x - m28) / s END AS z_28
FROM t
