SELECT activity_id, athlete_id, team_id, athlete_name, date_id, fetched_at, {metrics} FROM sessions
