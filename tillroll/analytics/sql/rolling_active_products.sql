WITH counted AS (
    SELECT storeId, (weekIndex + age)::INT AS weekIndex,
           count(DISTINCT productId) FILTER (age = 0) AS thisWeek, count(DISTINCT productId) AS lately
    FROM sales JOIN retail_days USING (dateId), range(13) ages(age)
    WHERE salesUnits > 0 AND storeId IS NOT NULL AND productId IS NOT NULL
    GROUP BY ALL
)
SELECT storeId, weekIndex, coalesce(thisWeek, 0) AS weekProducts, coalesce(lately, 0) AS trailingProducts
FROM (SELECT * FROM (SELECT DISTINCT storeId FROM counted), (SELECT DISTINCT weekIndex FROM retail_days))
LEFT JOIN counted USING (storeId, weekIndex)
