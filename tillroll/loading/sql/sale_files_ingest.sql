WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM sale_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
), split AS (
    SELECT file_id, number, [
        if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[1:-2])
        FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
    ] AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM files)
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
), headers AS (
    SELECT file_id, [lower(f) FOR f IN fields] AS names,
           ['saleid', 'netsales', 'salesunits', 'storeid', 'dateid', 'productid'] AS wanted
    FROM split WHERE number = 1
), picked AS (
    SELECT file_id, number, [fields[list_position(names, n)] FOR n IN wanted] AS v
    FROM split JOIN headers USING (file_id)
    WHERE number > 1 AND len(fields) = len(names)
      AND list_sort([n FOR n IN names IF list_contains(wanted, n)]) = list_sort(wanted)
)
SELECT file_id AS fileId, number::INT AS lineNumber,
       CASE WHEN regexp_full_match(v[1], ' *[+-]?[0-9]+ *') THEN try_cast(v[1] AS BIGINT) END AS saleId,
       CASE WHEN regexp_full_match(v[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(v[2] AS DOUBLE)) THEN try_cast(v[2] AS DOUBLE) END AS netSales,
       CASE WHEN regexp_full_match(v[3], ' *[+-]?[0-9]+ *') THEN try_cast(v[3] AS INT) END AS salesUnits,
       CASE WHEN regexp_full_match(v[4], ' *[+-]?[0-9]+ *') THEN try_cast(v[4] AS BIGINT) END AS storeId,
       CASE WHEN regexp_full_match(v[5], ' *[+-]?[0-9]+ *') THEN try_cast(v[5] AS BIGINT) END AS dateId,
       nullif(v[6], '') AS productId
FROM picked
