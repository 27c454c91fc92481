WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1 : i + 10])) AS terms
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, unnest(range(len(words))) AS start,
        unnest(list_transform(range(len(words)), lambda i: words[i + 1 : i + size])) AS terms
    FROM texts, (SELECT DISTINCT len(terms) AS size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + len(terms))) AS position FROM stretches JOIN windows USING (terms))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
