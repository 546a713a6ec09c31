SELECT uniqueKey, year, division, gender, category, channel, weekTag,
       coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits,
       count(*) AS salesRows, max(loadedAt) AS lastLoadedAt
FROM reported_sales
GROUP BY ALL
