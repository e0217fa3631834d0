SELECT team_id, athlete_id, date_id, count(*) AS rows FROM tagged GROUP BY ALL HAVING count(*) > 1
