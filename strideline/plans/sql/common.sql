WITH
accepted AS (
    SELECT * REPLACE (CAST(strptime(date_id, '%Y-%m-%d') AS DATE) AS date_id)
    FROM session_stats
    WHERE activity_id IS NOT NULL AND athlete_id IS NOT NULL AND date_id IS NOT NULL
      AND regexp_full_match(date_id, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(date_id, '%Y-%m-%d') IS NOT NULL
),
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY activity_id, athlete_id ORDER BY fetched_at DESC, seq ASC) = 1
),
sessions AS (
    SELECT activity_id, athlete_id, team_id,
           trim(regexp_replace(nfc_normalize(athlete_name), '\s+', ' ', 'g')) AS athlete_name,
           date_id, fetched_at, {finite_metrics}
    FROM latest
),
name_counts AS (
    SELECT athlete_id, athlete_name, count(*) AS n
    FROM sessions WHERE athlete_name IS NOT NULL GROUP BY athlete_id, athlete_name
),
names AS (
    SELECT athlete_id, athlete_name FROM name_counts
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY n DESC, athlete_name) = 1
),
daily_base AS (
    SELECT team_id, athlete_id, date_id, {rollup_metrics}
    FROM sessions GROUP BY team_id, athlete_id, date_id
),
daily AS (
    SELECT d.team_id, d.athlete_id, d.date_id, n.athlete_name, {metrics}
    FROM daily_base d LEFT JOIN names n USING (athlete_id)
),
latest_pulls AS (
    SELECT * FROM activities
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) = 1
),
team_offsets AS (
    SELECT team_id,
           CASE WHEN regexp_full_match(trim(time_zone), '[+-][0-9]{{1,2}}:?[0-9]{{2}}')
                THEN (CASE WHEN trim(time_zone)[1] = '-' THEN -1 ELSE 1 END)
                     * (CAST(regexp_extract(trim(time_zone), '^[+-]([0-9]{{1,2}}):?([0-9]{{2}})$', 1) AS INTEGER) * 3600
                        + CAST(regexp_extract(trim(time_zone), '^[+-]([0-9]{{1,2}}):?([0-9]{{2}})$', 2) AS INTEGER) * 60)
                ELSE 0 END AS offset_s
    FROM (SELECT team_id, any_value(time_zone) AS time_zone FROM teams GROUP BY team_id)
),
acts AS (
    SELECT p.id AS activity_id, p.team_id,
           make_timestamp(p.start_time * 1000000) AS start_ts,
           DATE '1970-01-01' + CAST(floor((p.start_time + coalesce(o.offset_s, 0)) / 86400) AS INTEGER) AS date_id,
           coalesce(list_filter(p.tag_list, lambda t: t.tag_type_name = 'Activity')[-1].tag_name, 'na') AS tag,
           p.pulled_at
    FROM latest_pulls p LEFT JOIN team_offsets o USING (team_id)
    WHERE p.start_time IS NOT NULL AND p.start_time >= 1672531200
),
usable_fetches AS (
    SELECT * FROM roster_payloads
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT')), true)
),
chosen_fetches AS (
    SELECT * FROM usable_fetches
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
parsed_fetches AS (
    SELECT fetch_id, activity_id, team_id, fetched_at,
           from_json(body, '[{{"id":"VARCHAR","first_name":"VARCHAR","last_name":"VARCHAR","position_name":"VARCHAR","tag_list":["VARCHAR"]}}]') AS recs
    FROM chosen_fetches
),
roster_records AS (
    SELECT fetch_id, activity_id, team_id, fetched_at, i AS seq, recs[i + 1] AS rec
    FROM (SELECT *, unnest(range(len(recs))) AS i FROM parsed_fetches)
),
roster_accepted AS (
    SELECT activity_id, rec.id AS athlete_id, team_id,
           trim(regexp_replace(nfc_normalize(rec.first_name || ' ' || rec.last_name), '\s+', ' ', 'g')) AS athlete_name,
           CASE WHEN rec.position_name = 'DB' THEN 'SAF' ELSE rec.position_name END AS position_name,
           CASE WHEN len(rec.tag_list) = 0 THEN 'Full' ELSE rec.tag_list[1] END AS tag_0,
           rec.tag_list[2] AS tag_1,
           CAST(seq AS INTEGER) AS seq, fetched_at
    FROM roster_records
    WHERE rec.id IS NOT NULL AND rec.first_name IS NOT NULL AND rec.last_name IS NOT NULL AND rec.tag_list IS NOT NULL
),
rosters AS (
    SELECT * FROM roster_accepted
    QUALIFY row_number() OVER (PARTITION BY activity_id, athlete_id ORDER BY seq) = 1
),
dated_rosters AS (
    SELECT r.*, a.date_id, a.start_ts FROM rosters r JOIN acts a USING (activity_id)
),
availability AS (
    SELECT team_id, athlete_id, date_id, position_name,
           arg_min(athlete_name, (start_ts, activity_id, seq)) AS athlete_name,
           CASE WHEN bool_or(tag_0 = 'Rehab') THEN 'Rehab' WHEN bool_or(tag_0 = 'Modified') THEN 'Modified'
                WHEN bool_or(tag_0 = 'Full') THEN 'Full'
                ELSE arg_min({{'v': tag_0}}, (start_ts, activity_id, seq)).v END AS tag_0,
           CASE WHEN bool_or(tag_1 = 'Rehab') THEN 'Rehab' WHEN bool_or(tag_1 = 'Modified') THEN 'Modified'
                WHEN bool_or(tag_1 = 'Full') THEN 'Full'
                ELSE arg_min({{'v': tag_1}}, (start_ts, activity_id, seq)).v END AS tag_1,
           NOT coalesce(bool_or(tag_0 IN ('Rehab', 'Modified', 'Full')), false) AS unknown
    FROM dated_rosters
    GROUP BY team_id, athlete_id, date_id, position_name
),
tag_votes AS (
    SELECT s.team_id, s.date_id, a.tag, count(*) AS n
    FROM sessions s JOIN acts a USING (activity_id)
    WHERE a.tag IS NOT NULL
    GROUP BY s.team_id, s.date_id, a.tag
),
activity_votes AS (
    SELECT s.team_id, s.date_id, s.activity_id, count(*) AS n
    FROM sessions s JOIN acts a USING (activity_id)
    GROUP BY s.team_id, s.date_id, s.activity_id
),
day_tags AS (
    SELECT v.team_id, v.date_id, t.tag, v.activity_id AS practice_tag
    FROM (SELECT * FROM activity_votes QUALIFY row_number() OVER (PARTITION BY team_id, date_id ORDER BY n DESC, activity_id) = 1) v
    LEFT JOIN (SELECT * FROM tag_votes QUALIFY row_number() OVER (PARTITION BY team_id, date_id ORDER BY n DESC, tag) = 1) t
    USING (team_id, date_id)
),
tagged AS (
    SELECT v.team_id, v.athlete_id, v.date_id, v.position_name, d.athlete_name, v.tag_0, v.tag_1,
           t.tag, t.practice_tag, {metrics}
    FROM availability v
    JOIN day_tags t ON t.team_id = v.team_id AND t.date_id = v.date_id
    JOIN daily d ON d.team_id = v.team_id AND d.athlete_id = v.athlete_id AND d.date_id = v.date_id
),
heaviest AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (
        PARTITION BY team_id, athlete_id, date_id
        ORDER BY total_player_load DESC NULLS LAST, position_name ASC NULLS LAST) = 1
),
series AS (
    SELECT *, CAST(date_id - DATE '1970-01-01' AS INTEGER) AS day FROM heaviest
),
full_participants AS (
    SELECT team_id, athlete_id, date_id, position_name, tag, tag_0, tag_1, {analysed}
    FROM heaviest WHERE tag_0 IN ('Full', 'Starter')
),
team_tag_mode AS (
    SELECT team_id, date_id, tag FROM (SELECT team_id, date_id, tag, count(*) AS n FROM full_participants WHERE tag IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY team_id, date_id ORDER BY n DESC, tag) = 1
),
team_tag0_mode AS (
    SELECT team_id, date_id, tag_0 FROM (SELECT team_id, date_id, tag_0, count(*) AS n FROM full_participants WHERE tag_0 IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY team_id, date_id ORDER BY n DESC, tag_0) = 1
),
team_daily AS (
    SELECT m.team_id, m.date_id, tt.tag, t0.tag_0, {analysed}
    FROM (SELECT team_id, date_id, {analysed_means} FROM full_participants GROUP BY team_id, date_id) m
    LEFT JOIN team_tag_mode tt USING (team_id, date_id)
    LEFT JOIN team_tag0_mode t0 USING (team_id, date_id)
),
team_series AS (
    SELECT *, CAST(date_id - DATE '1970-01-01' AS INTEGER) AS day FROM team_daily
)
