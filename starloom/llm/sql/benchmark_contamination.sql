WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), wanted AS (
    SELECT id::VARCHAR AS item, run FROM runs WHERE is_item AND (len(run) = 13 OR place = 1)
), passages AS (
    SELECT id, place, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM wanted) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(place, place + len(run))) AS hit FROM passages JOIN wanted USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
