, t AS (
SELECT team_id, athlete_id, date_id, tag, total_player_load AS x,
  CASE WHEN count(total_player_load) OVER w7 >= 3 THEN avg(total_player_load) OVER w7 END AS g7,
  CASE WHEN count(total_player_load) OVER w14 >= 6 THEN avg(total_player_load) OVER w14 END AS g14,
  CASE WHEN count(total_player_load) OVER w21 >= 9 THEN avg(total_player_load) OVER w21 END AS g21,
  CASE WHEN count(total_player_load) OVER w28 >= 12 THEN avg(total_player_load) OVER w28 END AS g28,
  stddev_samp(total_player_load) OVER (PARTITION BY team_id, athlete_id, tag) AS s
FROM series WHERE tag IS NOT NULL
WINDOW w7 AS (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w21 AS (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 21 PRECEDING AND 1 PRECEDING),
       w28 AS (PARTITION BY team_id, athlete_id, tag ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT team_id, athlete_id, date_id, tag, g7 AS gated_mean_7, g14 AS gated_mean_14, g21 AS gated_mean_21, g28 AS gated_mean_28,
  CASE WHEN s <> 0 THEN x - g7 / s END AS gated_score_7, CASE WHEN s <> 0 THEN x - g14 / s END AS gated_score_14,
  CASE WHEN s <> 0 THEN x - g21 / s END AS gated_score_21, CASE WHEN s <> 0 THEN x - g28 / s END AS gated_score_28
FROM t
