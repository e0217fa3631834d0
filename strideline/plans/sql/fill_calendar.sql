, spans AS (SELECT team_id, athlete_id, min(date_id) AS lo, max(date_id) AS hi FROM heaviest GROUP BY ALL)
, days AS (SELECT team_id, athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM spans)
SELECT d.team_id, d.athlete_id, d.date_id, h.total_player_load AS x, h.athlete_id IS NULL AS filled
FROM days d LEFT JOIN heaviest h USING (team_id, athlete_id, date_id)
