SELECT activity_id, athlete_id, team_id, athlete_name, position_name, tag_0, tag_1, seq, fetched_at FROM rosters
