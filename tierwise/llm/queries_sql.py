"""DuckDB SQL equivalents of the corpus queries, limited to columns that involve no model or randomness."""

EXACT_DUPLICATES = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM contents WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)"""

LICENSE_PHRASES = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, [
        {place: place, label: CASE
            WHEN words[place + 1:place + 2] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[place + 1:place + 3] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[place + 1:place + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END}
        FOR place IN range(len(words))] AS places,
        [p FOR p IN places IF p.label IS NOT NULL] AS found
    FROM words)
SELECT doc_id, n_words, len(found) AS n_base, found[1].place AS first_word, found[-1].place AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([f.label FOR f IN found])), ','), '') AS base_labels
FROM places"""

SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""
