WITH RECURSIVE sweeps(sweep, storeId, weekIndex, units, storeFactor, weekFactor) AS (
    SELECT 0, storeId, weekIndex, sum(salesUnits), NULL::DOUBLE, 1::DOUBLE
    FROM sales JOIN retail_days USING (dateId)
    WHERE salesUnits > 0 AND storeId IS NOT NULL
    GROUP BY storeId, weekIndex
    UNION ALL
    SELECT sweep + 1, storeId, weekIndex, units, size,
           sum(units) OVER (PARTITION BY weekIndex) / sum(size) OVER (PARTITION BY weekIndex)
    FROM (
        SELECT *, sum(units) OVER (PARTITION BY storeId) / sum(weekFactor) OVER (PARTITION BY storeId) AS size
        FROM sweeps WHERE sweep < 10
    )
), fitted AS (
    SELECT * FROM sweeps WHERE sweep = 10
)
SELECT storeId, weekIndex, storeFactor * weekFactor AS estimatedUnits
FROM (SELECT storeId, max(storeFactor) AS storeFactor, list(weekIndex) AS observed FROM fitted GROUP BY ALL),
     (SELECT weekIndex, max(weekFactor) AS weekFactor FROM fitted GROUP BY ALL)
WHERE weekIndex BETWEEN list_min(observed) AND list_max(observed) AND NOT list_contains(observed, weekIndex)
