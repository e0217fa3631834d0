SELECT team_id, athlete_name, count(DISTINCT athlete_id) AS ids, list_sort(list(DISTINCT athlete_id)) AS athlete_ids
FROM daily WHERE athlete_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT athlete_id) >= 2
