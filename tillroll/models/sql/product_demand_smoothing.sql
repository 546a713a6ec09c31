WITH weeks AS (
    SELECT productId, weekIndex, sum(salesUnits)::DOUBLE AS units,
           coalesce(weekIndex - lag(weekIndex) OVER (PARTITION BY productId ORDER BY weekIndex), 1)::DOUBLE AS gap
    FROM sales JOIN retail_days USING (dateId)
    WHERE salesUnits > 0 AND productId IS NOT NULL
    GROUP BY productId, weekIndex
)
SELECT *, demandSize / demandInterval AS weeklyRate
FROM (
    SELECT productId, count(*)::INT AS sellingWeeks, max(weekIndex) AS lastWeek,
           list_reduce(list(units ORDER BY weekIndex), lambda old, new: 0.9 * old + 0.1 * new) AS demandSize,
           list_reduce(list(gap ORDER BY weekIndex), lambda old, new: 0.9 * old + 0.1 * new) AS demandInterval
    FROM weeks
    GROUP BY productId
)
