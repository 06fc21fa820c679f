WITH texts AS (
  SELECT false AS is_item, doc_id::VARCHAR AS id, text FROM documents
  UNION ALL SELECT true, item_id::VARCHAR, text FROM benchmark
), split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), lengths AS (
  SELECT DISTINCT least(len(words), 13) AS n FROM split WHERE is_item AND len(words) > 0
), windows AS (
  SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS place,
    unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
  FROM split JOIN lengths ON NOT is_item OR n = least(len(words), 13)
), hits AS (
  SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + doc.n)) AS word_no
  FROM windows doc JOIN windows item ON doc.phrase = item.phrase AND NOT doc.is_item AND item.is_item
), found AS (
  SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hits GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
