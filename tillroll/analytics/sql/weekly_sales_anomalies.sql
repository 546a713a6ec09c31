WITH sold AS (
    SELECT productId, weekIndex, sum(netSales) AS amount, sum(salesUnits)::BIGINT AS units, true AS present
    FROM sales JOIN retail_days USING (dateId)
    WHERE productId IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT productId, unnest(generate_series(min(weekIndex), max(weekIndex)))::INT AS weekIndex
    FROM sold GROUP BY productId
), quarters AS (
    SELECT productId, weekIndex, coalesce(units, 0) AS salesUnits, list(coalesce(units, 0)) OVER (
        PARTITION BY productId ORDER BY weekIndex ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM grid LEFT JOIN sold USING (productId, weekIndex)
)
SELECT productId, weekIndex, salesUnits, medianUnits,
       list_median([abs(u - medianUnits) FOR u IN earlier])::BIGINT AS spread
FROM (SELECT *, list_median(earlier)::BIGINT AS medianUnits FROM quarters WHERE len(earlier) = 13)
WHERE abs(salesUnits - medianUnits) > 5 * greatest(spread, 1)
