WITH numbered AS (
    SELECT *, row_number() OVER same_name AS delivery, lead(file_id) OVER same_name IS NOT NULL AS superseded
    FROM sale_files
    WINDOW same_name AS (PARTITION BY file_name ORDER BY received_at, file_id)
), compared AS (
    SELECT *, first(file_id) OVER (PARTITION BY csv_text, superseded ORDER BY received_at, file_id) AS original
    FROM numbered
)
SELECT file_id AS fileId, file_name AS fileName, delivery::INT AS delivery,
       CASE WHEN superseded THEN 'superseded' WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN original <> file_id THEN 'copy' ELSE 'current' END AS status,
       if(status = 'copy', original, NULL) AS copyOf, coalesce(strlen(csv_text), 0) AS sizeBytes
FROM compared
