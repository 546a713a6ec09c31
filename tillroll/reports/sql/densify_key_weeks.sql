SELECT uniqueKey, year, division, gender, category, channel, 'W' || week AS weekTag,
       coalesce(sum(netSales) FILTER (weekNumber = week), 0) AS netSales,
       coalesce(sum(salesUnits) FILTER (weekNumber = week), 0)::BIGINT AS salesUnits,
       NOT bool_or(weekNumber = week) AS filled
FROM reported_sales, range(1, 53) weeks(week)
GROUP BY ALL
