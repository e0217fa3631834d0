SELECT d.*, t.tag, t.practice_tag FROM daily d JOIN day_tags t USING (team_id, date_id)
