SELECT pair_key, count(*) AS pair_count,
    list_reverse_sort(list(DISTINCT pair_value))[1:3] AS top_values
FROM complete_pairs
GROUP BY pair_key
