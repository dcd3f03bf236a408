WITH texts AS (
    SELECT row_number() OVER () AS row, id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
item_windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, least(len(words), 13) AS width, words[place : place + width - 1] AS phrase
    FROM places WHERE is_item AND place + width - 1 <= len(words)),
hits AS (
    SELECT row, item_id, unnest(range(place, place + width)) AS word
    FROM (SELECT row, place, words[place : place + width - 1] AS phrase
          FROM places, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item)
    JOIN item_windows USING (phrase))
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item GROUP BY row, id
