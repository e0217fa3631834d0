SELECT team_id, start_ts, count(*) AS activities,
       CASE WHEN count(*) = 1 THEN max(tag)
            ELSE coalesce(arg_min(tag, activity_id) FILTER (WHERE contains(tag, 'MD')), 'na') END AS tag
FROM acts GROUP BY team_id, start_ts
