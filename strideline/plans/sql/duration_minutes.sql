SELECT team_id, athlete_id, date_id, average_duration_session / 60 AS average_duration_min, total_duration FROM daily
