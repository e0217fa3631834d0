, t AS (SELECT team_id, date_id, total_player_load AS x,
  avg(total_player_load) OVER (PARTITION BY team_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m28 FROM team_series)
SELECT team_id, date_id, CASE WHEN m28 <> 0 THEN x / m28 END AS acwr FROM t
