SELECT d.* FROM daily d JOIN (SELECT team_id, max(date_id) AS latest FROM daily GROUP BY team_id) c USING (team_id)
WHERE d.date_id > c.latest - 5 - 33
