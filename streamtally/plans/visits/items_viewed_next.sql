SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY move_count DESC, next_item_id))::INT AS place,
    next_item_id, move_count
FROM item_moves
QUALIFY place <= 3
