, t AS (
SELECT team_id, date_id, tag, total_player_load AS x,
  avg(total_player_load) OVER (PARTITION BY team_id, tag ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS m14,
  avg(total_player_load) OVER (PARTITION BY team_id, tag ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING) AS m21,
  avg(total_player_load) OVER (PARTITION BY team_id, tag ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m28,
  stddev_samp(total_player_load) OVER (PARTITION BY team_id, tag) AS s
FROM team_series WHERE tag IS NOT NULL
)
SELECT team_id, date_id, tag, m14 AS tagged_mean_14, m21 AS tagged_mean_21, m28 AS tagged_mean_28,
  CASE WHEN s <> 0 THEN (x - m14) / s END AS tagged_z_14, CASE WHEN s <> 0 THEN (x - m21) / s END AS tagged_z_21,
  CASE WHEN s <> 0 THEN (x - m28) / s END AS tagged_z_28, CASE WHEN m28 <> 0 THEN x / m28 END AS tagged_acwr
FROM t
