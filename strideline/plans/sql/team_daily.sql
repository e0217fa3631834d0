SELECT * FROM team_daily
