SELECT pair_key, count(*) AS pair_count, arg_min(pair_value, seq) AS first_value,
    arg_max(pair_value, seq) AS last_value, count(*) FILTER (pair_value > previous) AS rises,
    count(*) FILTER (pair_value < previous) AS falls
FROM (
    SELECT *, lag(pair_value) OVER (PARTITION BY pair_key ORDER BY seq) AS previous
    FROM complete_pairs
)
GROUP BY pair_key
