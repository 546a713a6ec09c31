WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY columnName, value) AS frequency
    FROM raw_sales UNPIVOT INCLUDE NULLS (value FOR columnName IN (COLUMNS(*)))
)
SELECT columnName, count(frequency) AS totalRows, count(frequency) - count(value) AS nullRows,
       count(DISTINCT value) AS distinctValues,
       count(*) FILTER (value <> trim(value, ' ')) AS paddedRows,
       count(*) FILTER (regexp_full_match(value, '[0-9]+')) AS digitRows,
       min(length(value))::INT AS minLength, max(length(value))::INT AS maxLength,
       first(value ORDER BY frequency DESC, value) AS topValue, coalesce(max(frequency), 0) AS topRows
FROM (SELECT unnest(['saleid', 'netsales', 'salesunits', 'storeid', 'dateid', 'productid']) AS columnName)
LEFT JOIN cells USING (columnName)
GROUP BY ALL
