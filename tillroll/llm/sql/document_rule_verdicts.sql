WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
repeats AS (
    SELECT doc, place
    FROM (
        SELECT doc, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[p] || ' ' || words[p + 1] || ' ' || words[p + 2] FOR p IN range(1, len(words) - 1)])
                   AS phrase
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
),
covered AS (SELECT doc, count(DISTINCT place + step) AS repeated FROM repeats, range(3) steps(step) GROUP BY doc),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           string_split(content, chr(10)) AS lines,
           [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled,
           coalesce(repeated, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(filled) - len(list_distinct(filled)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND 2 * n_dup_lines <= len(lines) AS kept
FROM counts
