, t AS (
SELECT team_id, athlete_id, date_id, total_player_load AS x,
  avg(total_player_load) OVER w7 AS m7, stddev_pop(total_player_load) OVER w7 AS s7,
  avg(total_player_load) OVER w14 AS m14, stddev_pop(total_player_load) OVER w14 AS s14,
  avg(total_player_load) OVER w21 AS m21, stddev_pop(total_player_load) OVER w21 AS s21,
  avg(total_player_load) OVER w28 AS m28, stddev_pop(total_player_load) OVER w28 AS s28
FROM series
WINDOW w7 AS (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w21 AS (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING),
       w28 AS (PARTITION BY team_id, athlete_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT team_id, athlete_id, date_id,
  CASE WHEN s7 <> 0 THEN (x - m7) / s7 END AS z_7, CASE WHEN s14 <> 0 THEN (x - m14) / s14 END AS z_14,
  CASE WHEN s21 <> 0 THEN (x - m21) / s21 END AS z_21, CASE WHEN s28 <> 0 THEN (x - m28) / s28 END AS z_28
FROM t
