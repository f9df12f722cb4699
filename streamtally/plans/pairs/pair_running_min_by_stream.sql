SELECT seq, pair_key, min(seq) OVER (PARTITION BY pair_key, best_value) AS best_seq, best_value
FROM (
    SELECT *, min(pair_value) OVER (PARTITION BY pair_key ORDER BY seq) AS best_value
    FROM complete_pairs
)
