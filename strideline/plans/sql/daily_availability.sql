SELECT team_id, athlete_id, date_id, position_name, athlete_name, tag_0, tag_1, unknown FROM availability
