SELECT activity_id, team_id, start_ts, date_id, tag, pulled_at FROM acts
