WITH forms AS (
    SELECT list_filter(string_split(word, ''), lambda letter, i: i = 1 OR letter <> word[i - 1])
        AS letters
    FROM corpus_words
    WHERE regexp_full_match(word, '[a-z]+')
)
SELECT array_to_string(list_sort(letters), '') AS word_key, count(*) AS word_count,
    count(DISTINCT letters) AS form_count
FROM forms
GROUP BY word_key
