SELECT team_id, count(*) AS rows, count(DISTINCT date_id) AS distinct_dates,
       min(CASE WHEN regexp_full_match(date_id, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date_id, '%Y-%m-%d') AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(date_id, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date_id, '%Y-%m-%d') AS DATE) END) AS last_date,
       count(*) FILTER (WHERE total_player_load IS NULL OR isnan(total_player_load)) AS null_loads,
       count(DISTINCT athlete_id) AS athletes
FROM session_stats GROUP BY team_id
