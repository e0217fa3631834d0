, used AS (
    SELECT t.tag_type_name, t.tag_name, count(DISTINCT p.id) AS n
    FROM latest_pulls p, LATERAL (SELECT unnest(p.tag_list) AS t) u(t)
    GROUP BY ALL
)
SELECT c.tag_id, c.tag_type_name, c.tag_name, coalesce(u.n, 0) AS activities
FROM tag_catalog c LEFT JOIN used u ON u.tag_type_name = c.tag_type_name AND u.tag_name = c.tag_name
