WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM split
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id,
    min(origin) = doc_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
