SELECT d.*, v.position_name, v.tag_0, v.tag_1
FROM daily d JOIN availability v USING (team_id, athlete_id, date_id)
