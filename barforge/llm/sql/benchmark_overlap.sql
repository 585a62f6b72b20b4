WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
placed AS (
    SELECT text_id, doc_id, item_id, least(len(words), 10) AS size,
        unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM worded),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, size, words::VARCHAR AS phrase FROM ahead WHERE item_id IS NOT NULL AND len(words) = size),
stretches AS (
    SELECT doc_id, start, words[1:sizes.size]::VARCHAR AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows) sizes WHERE item_id IS NULL),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL
