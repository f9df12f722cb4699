SELECT pair_key, pair_count,
    (((total + (1::HUGEINT << 63)) & ((1::HUGEINT << 64) - 1)) - (1::HUGEINT << 63))::BIGINT
        AS value_sum,
    latest_seq, latest_value
FROM (
    SELECT pair_key, count(*) AS pair_count, sum(pair_value) AS total, max(seq) AS latest_seq,
        arg_max(pair_value, seq) AS latest_value
    FROM complete_pairs
    GROUP BY pair_key
)
