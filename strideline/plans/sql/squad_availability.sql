SELECT team_id, date_id, count(DISTINCT athlete_id) AS athletes,
       count(DISTINCT athlete_id) FILTER (WHERE tag_0 = 'Full') AS full,
       count(DISTINCT athlete_id) FILTER (WHERE tag_0 = 'Starter') AS starter,
       count(DISTINCT athlete_id) FILTER (WHERE tag_0 = 'Modified') AS modified,
       count(DISTINCT athlete_id) FILTER (WHERE tag_0 = 'Rehab') AS rehab,
       count(DISTINCT athlete_id) FILTER (WHERE tag_0 IS NULL OR tag_0 NOT IN ('Full', 'Starter', 'Modified', 'Rehab')) AS other
FROM availability GROUP BY team_id, date_id
