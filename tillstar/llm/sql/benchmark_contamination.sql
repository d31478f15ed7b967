WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
shingled AS (
    SELECT is_item, id, list_distinct([
        array_to_string(words[place : place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
),
members AS MATERIALIZED (SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
contained AS (
    SELECT doc.id AS doc_id, count(*) / item.size AS share
    FROM members AS doc JOIN members AS item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.size
    HAVING 5 * count(*) >= 4 * item.size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
