WITH sold AS (
    SELECT *, min(weekIndex) OVER (PARTITION BY productId) AS launchWeek
    FROM sales JOIN retail_days USING (dateId)
    WHERE salesUnits > 0 AND productId IS NOT NULL
)
SELECT launchWeek, weekIndex - launchWeek AS ageWeeks, cohortProducts, count(DISTINCT productId) AS activeProducts,
       coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits
FROM sold
JOIN (SELECT launchWeek, count(DISTINCT productId) AS cohortProducts FROM sold GROUP BY ALL) USING (launchWeek)
GROUP BY ALL
