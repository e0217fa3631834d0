SELECT s.activity_id, s.athlete_id, s.team_id, s.date_id AS stats_date, a.date_id AS activity_date,
       CAST(a.start_ts AS DATE) AS utc_date
FROM sessions s JOIN acts a USING (activity_id) WHERE s.date_id <> a.date_id
