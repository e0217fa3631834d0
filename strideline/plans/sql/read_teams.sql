SELECT team_id, name, time_zone FROM teams
