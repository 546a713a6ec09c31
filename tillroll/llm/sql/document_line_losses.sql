WITH lines AS (
    SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, length(spelling) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY spelling) AS dropped
    FROM (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
        FROM lines
    )
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc, doc_id
