SELECT seq, format('key:{},value:{}', pair_key, pair_value) AS label FROM complete_pairs
