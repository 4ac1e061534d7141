WITH texts AS (
    SELECT true AS is_item, item_id::VARCHAR AS item_id, NULL AS doc_id, text FROM benchmark
    UNION ALL SELECT false, NULL, doc_id, text FROM documents),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, item_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT row_no, is_item, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc.row_no, item.item_id, unnest(range(doc.start, doc.start + doc.size)) AS word
          FROM windows doc JOIN windows item USING (phrase)
          WHERE item.is_item AND NOT doc.is_item)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
