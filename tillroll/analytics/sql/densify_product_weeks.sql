WITH sold AS (
    SELECT productId, weekIndex, sum(netSales) AS amount, sum(salesUnits)::BIGINT AS units, true AS present
    FROM sales JOIN retail_days USING (dateId)
    WHERE productId IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT productId, unnest(generate_series(min(weekIndex), max(weekIndex)))::INT AS weekIndex
    FROM sold GROUP BY productId
)
SELECT productId, weekIndex, coalesce(amount, 0) AS netSales, coalesce(units, 0) AS salesUnits,
       present IS NULL AS filled
FROM grid LEFT JOIN sold USING (productId, weekIndex)
