SELECT seq, pair_key,
    (((keys + (1::HUGEINT << 63)) & ((1::HUGEINT << 64) - 1)) - (1::HUGEINT << 63))::BIGINT
        AS key_sum,
    (((total + (1::HUGEINT << 63)) & ((1::HUGEINT << 64) - 1)) - (1::HUGEINT << 63))::BIGINT
        AS value_sum
FROM (
    SELECT *, sum(pair_key) OVER so_far AS keys, sum(pair_value) OVER so_far AS total
    FROM complete_pairs
    WINDOW so_far AS (PARTITION BY pair_key ORDER BY seq)
)
