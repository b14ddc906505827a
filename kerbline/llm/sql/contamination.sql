WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, item_no, least(len(words), 10) AS size, unnest(starts) AS item_start,
           unnest([array_to_string(words[first:first + 9], ' ') FOR first IN starts]) AS run
    FROM (
        SELECT *, row_number() OVER () AS item_no, range(1, greatest(len(words) - 8, 2)) AS starts
        FROM worded
        WHERE doc_id IS NULL AND len(words) > 0)
), runs AS (
    SELECT doc_id, size, unnest(starts) AS start,
           unnest([array_to_string(words[first:first + size - 1], ' ') FOR first IN starts]) AS run
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM worded)
        WHERE doc_id IS NOT NULL)
), occurrences AS (
    SELECT *, start - row_number() OVER (PARTITION BY doc_id, item_no, start - item_start ORDER BY start) AS chain
    FROM runs JOIN windows USING (run, size)
), longest AS (
    SELECT doc_id, count(*) + size - 1 AS length, min(start) - 1 AS longest_match_at
    FROM occurrences
    GROUP BY doc_id, item_no, start - item_start, chain, size
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, longest_match_at) = 1
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated,
       coalesce(length, 0) AS longest_match, longest_match_at
FROM worded
LEFT JOIN hits USING (doc_id)
LEFT JOIN longest USING (doc_id)
WHERE doc_id IS NOT NULL
