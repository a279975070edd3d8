WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
),
worded AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
),
passages AS (
    SELECT
        * EXCLUDE (words),
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
),
hit_words AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
),
counted AS (
    SELECT
        doc_id,
        len(any_value(words)) AS n_words,
        count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(hit_words.item_id))) AS item_ids
    FROM worded LEFT JOIN hit_words USING (doc_id)
    WHERE NOT is_item
    GROUP BY doc_id
)
SELECT
    doc_id,
    n_words,
    n_hit,
    len(item_ids) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM counted
