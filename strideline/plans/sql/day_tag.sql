SELECT team_id, date_id, tag, practice_tag FROM day_tags
