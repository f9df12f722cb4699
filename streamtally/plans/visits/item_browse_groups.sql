WITH RECURSIVE traffic AS (
    SELECT item, other, sum(move_count) AS moves
    FROM (
        SELECT item_id AS item, next_item_id AS other, move_count FROM item_moves
        UNION ALL
        SELECT next_item_id, item_id, move_count FROM item_moves
    )
    GROUP BY ALL
),
links AS (
    SELECT item, other
    FROM traffic
    QUALIFY moves >= 2
        AND 20 * moves >= sum(moves) OVER (PARTITION BY item)
        AND 20 * moves >= sum(moves) OVER (PARTITION BY other)
),
items AS (
    SELECT item_id, count(*) AS views FROM page_views GROUP BY item_id
),
reach(item_id, member) AS (
    SELECT item_id, item_id FROM items
    UNION
    SELECT reach.item_id, links.other FROM reach JOIN links ON links.item = reach.member
)
SELECT reach.item_id, min(member) AS group_id, count(*) AS group_size,
    sum(views)::BIGINT AS group_views
FROM reach JOIN items ON items.item_id = reach.member
GROUP BY reach.item_id
