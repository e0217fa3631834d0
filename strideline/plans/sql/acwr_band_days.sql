, firsts AS (SELECT team_id, athlete_id, min(day) AS first_day FROM series GROUP BY ALL)
, ewma AS (
SELECT a.team_id, a.athlete_id, a.date_id,
  CASE WHEN count(b.day) = 0 THEN CASE WHEN a.day = f.first_day THEN 0.0 END
       ELSE sum(pow(6/8, a.day - b.day) * b.total_player_load) / sum(pow(6/8, a.day - b.day)) END AS ewma_7,
  CASE WHEN count(b.day) = 0 THEN CASE WHEN a.day = f.first_day THEN 0.0 END
       ELSE sum(pow(27/29, a.day - b.day) * b.total_player_load) / sum(pow(27/29, a.day - b.day)) END AS ewma_28
FROM series a JOIN firsts f USING (team_id, athlete_id)
LEFT JOIN series b ON b.team_id = a.team_id AND b.athlete_id = a.athlete_id AND b.day < a.day AND b.total_player_load IS NOT NULL
GROUP BY a.team_id, a.athlete_id, a.date_id, a.day, f.first_day
)
, acwr AS (SELECT team_id, athlete_id, date_id, CASE WHEN ewma_28 <> 0 THEN ewma_7 / ewma_28 END AS acwr FROM ewma)
SELECT team_id, athlete_id, date_id, acwr, CASE WHEN acwr < 0.9 THEN 'low' ELSE 'high' END AS side FROM acwr WHERE acwr < 0.9 OR acwr > 1.2
