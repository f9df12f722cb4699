SELECT seq, pair_key, value_count,
    (((total + (1::HUGEINT << 63)) & ((1::HUGEINT << 64) - 1)) - (1::HUGEINT << 63))::BIGINT
        AS value_sum,
    value_min, value_max
FROM (
    SELECT *, count(pair_value) OVER so_far AS value_count, sum(pair_value) OVER so_far AS total,
        min(pair_value) OVER so_far AS value_min, max(pair_value) OVER so_far AS value_max
    FROM keyed_pairs
    WINDOW so_far AS (PARTITION BY pair_key ORDER BY seq)
)
