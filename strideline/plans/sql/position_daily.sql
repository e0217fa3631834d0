, pos_tag AS (
    SELECT team_id, position_name, date_id, tag FROM (SELECT team_id, position_name, date_id, tag, count(*) AS n FROM full_participants WHERE tag IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY team_id, position_name, date_id ORDER BY n DESC, tag) = 1
), pos_tag0 AS (
    SELECT team_id, position_name, date_id, tag_0 FROM (SELECT team_id, position_name, date_id, tag_0, count(*) AS n FROM full_participants WHERE tag_0 IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY team_id, position_name, date_id ORDER BY n DESC, tag_0) = 1
)
SELECT m.team_id, m.position_name, m.date_id, t.tag, t0.tag_0, {analysed}
FROM (SELECT team_id, position_name, date_id, {analysed_means} FROM full_participants GROUP BY ALL) m
LEFT JOIN pos_tag t ON t.team_id = m.team_id AND t.position_name IS NOT DISTINCT FROM m.position_name AND t.date_id = m.date_id
LEFT JOIN pos_tag0 t0 ON t0.team_id = m.team_id AND t0.position_name IS NOT DISTINCT FROM m.position_name AND t0.date_id = m.date_id
