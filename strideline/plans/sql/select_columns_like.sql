SELECT team_id, athlete_id, date_id, position_name, tag_0, tag_1, total_player_load, player_load_per_minute, average_player_load_session
FROM tagged
