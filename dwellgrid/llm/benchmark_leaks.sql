WITH words AS (
    SELECT doc_id AS id, false AS is_item, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM documents
    UNION ALL
    SELECT item_id, true, regexp_extract_all(lower(text), '[\pL\pM\pN]+') FROM benchmark
), shingles AS (
    SELECT DISTINCT id, is_item,
           unnest([words[i:i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM words
    WHERE len(words) > 0
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS containment
    FROM shingles d JOIN items i USING (shingle)
    WHERE NOT d.is_item
    GROUP BY d.id, i.id, i.size
    HAVING containment >= 0.5
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(containment), 0) AS max_containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
