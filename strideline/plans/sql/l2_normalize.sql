, n AS (SELECT team_id, athlete_id, sqrt(sum(total_player_load * total_player_load)) AS norm FROM heaviest GROUP BY ALL)
SELECT h.team_id, h.athlete_id, h.date_id, CASE WHEN n.norm <> 0 THEN h.total_player_load / n.norm END AS x_l2
FROM heaviest h JOIN n USING (team_id, athlete_id)
