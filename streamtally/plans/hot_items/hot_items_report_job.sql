WITH ranked AS (
    SELECT hour_end, item_id, count(*) AS views,
        row_number() OVER (PARTITION BY hour_end ORDER BY count(*) DESC, item_id) - 1 AS number
    FROM csv_events
    WHERE behavior = 'pv' AND clock_ms < hour_end
    GROUP BY hour_end, item_id
)
SELECT hour_end AS window_end,
    concat_ws(
        chr(10),
        repeat('=', 36),
        '时间: ' || strftime(make_timestamp(hour_end * 1000), '%Y-%m-%d %H:%M:%S.0'),
        string_agg(
            format('No{}:  商品ID={}  浏览量={}', number, item_id, views), chr(10) ORDER BY number
        ),
        repeat('=', 36),
        chr(10)
    ) AS report
FROM ranked
WHERE number < 3
GROUP BY hour_end
