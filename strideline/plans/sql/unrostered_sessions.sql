SELECT coalesce(s.activity_id, r.activity_id) AS activity_id, coalesce(s.athlete_id, r.athlete_id) AS athlete_id,
       coalesce(s.team_id, r.team_id) AS team_id,
       CASE WHEN r.activity_id IS NULL THEN 'stats_only' ELSE 'roster_only' END AS side
FROM sessions s FULL OUTER JOIN rosters r ON s.activity_id = r.activity_id AND s.athlete_id = r.athlete_id
WHERE s.activity_id IS NULL OR r.activity_id IS NULL
