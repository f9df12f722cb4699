-- Relations that the SQL definitions of the queries share. Times ending in _end or _ms are epoch
-- milliseconds.
WITH timed_events AS (
    SELECT *,
        event_sec * 1000 AS event_ms,
        (floor(event_sec / 3600)::BIGINT + 1) * 3600000 AS hour_end,
        (floor(event_sec / 43200)::BIGINT + 1) * 43200000 AS half_day_end,
        max(event_sec) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000
            AS newest_ms
    FROM user_behaviors
    WHERE event_sec IS NOT NULL
),
page_views AS (
    SELECT * FROM timed_events WHERE behavior = 'pv' AND item_id IS NOT NULL
),
hourly_places AS (
    SELECT item_id, hour_end AS window_end, count(*) AS view_count,
        row_number() OVER (PARTITION BY hour_end ORDER BY count(*) DESC, item_id) AS place
    FROM page_views
    GROUP BY item_id, hour_end
),
sliding_views AS (
    SELECT item_id, (floor(event_sec / 300)::BIGINT + step) * 300000 AS window_end,
        count(*) AS view_count
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM page_views)
    GROUP BY ALL
),
visit_events AS (
    SELECT *,
        min(event_ms) OVER (PARTITION BY user_id, visit_no) AS session_start,
        max(event_ms) OVER (PARTITION BY user_id, visit_no) + 1800000 AS session_end
    FROM (
        SELECT *,
            count(*) FILTER (pause_sec > 1800) OVER (PARTITION BY user_id ORDER BY event_sec, seq)
                AS visit_no
        FROM (
            SELECT *,
                event_sec - lag(event_sec) OVER (PARTITION BY user_id ORDER BY event_sec, seq)
                    AS pause_sec
            FROM timed_events
            WHERE user_id IS NOT NULL
        )
    )
),
item_moves AS (
    SELECT item_id, next_item_id, count(*) AS move_count
    FROM (
        SELECT item_id, lead(item_id) OVER trail AS next_item_id,
            lead(event_sec) OVER trail - event_sec AS pause_sec
        FROM page_views
        WHERE user_id IS NOT NULL
        WINDOW trail AS (PARTITION BY user_id ORDER BY event_sec, seq)
    )
    WHERE item_id <> next_item_id AND pause_sec <= 1800
    GROUP BY ALL
),
csv_lines AS (
    SELECT seq, file_name, line,
        if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(f[3], '-?[0-9]+'), try_cast(f[3] AS INT), NULL) AS category_id,
        f[4] AS behavior,
        if(regexp_full_match(f[5], '-?[0-9]{1,10}'), try_cast(f[5] AS BIGINT), NULL) AS event_sec,
        CASE
            WHEN line = '' THEN 'blank'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN item_id IS NULL THEN 'bad_item'
            WHEN category_id IS NULL THEN 'bad_category'
            WHEN event_sec IS NULL THEN 'bad_time'
        END AS reason
    FROM (SELECT DISTINCT *, string_split(line, ',') AS f FROM behavior_csv_lines)
),
csv_events AS (
    SELECT *,
        (floor(event_sec / 3600)::BIGINT + 1) * 3600000 AS hour_end,
        (floor(event_sec / 43200)::BIGINT + 1) * 43200000 AS half_day_end,
        max(event_sec) OVER (ORDER BY seq) * 1000 AS clock_ms
    FROM csv_lines
    WHERE reason IS NULL
),
corpus_words AS (
    SELECT seq, unnest(found) AS word, generate_subscripts(found, 1) AS word_no
    FROM (SELECT seq, regexp_extract_all(lower(line), '[a-z0-9_]+') AS found FROM text_lines)
),
corpus_tokens AS (
    SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY word_no) - 1)::INT AS pos, word
    FROM (
        SELECT seq, word, word_no FROM corpus_words
        UNION ALL
        SELECT seq, '', 0
        FROM text_lines
        WHERE line = '' OR regexp_matches(lower(line), '^[^a-z0-9_]+[a-z0-9_]')
    )
),
feed_words AS (
    SELECT conn_id, floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
        (floor(arrived_ms / 60000)::BIGINT + 1) * 60000 AS window_end,
        unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word
    FROM feed_lines
),
complete_pairs AS (
    SELECT * FROM keyed_pairs WHERE pair_key IS NOT NULL AND pair_value IS NOT NULL
)
