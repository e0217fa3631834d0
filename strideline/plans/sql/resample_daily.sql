, per_day AS (SELECT team_id, athlete_id, date_id, count(*) AS sessions, avg(total_player_load) AS mean_load, max(total_player_load) AS max_load
              FROM sessions GROUP BY ALL)
, spans AS (SELECT team_id, athlete_id, min(date_id) AS lo, max(date_id) AS hi FROM per_day GROUP BY ALL)
, days AS (SELECT team_id, athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_id FROM spans)
SELECT d.team_id, d.athlete_id, d.date_id, coalesce(p.sessions, 0) AS sessions, p.mean_load, p.max_load
FROM days d LEFT JOIN per_day p USING (team_id, athlete_id, date_id)
