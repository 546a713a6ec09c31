SELECT year, country, channel, division,
       grouping(country) = 1 AS allCountries, grouping(channel) = 1 AS allChannels,
       grouping(division) = 1 AS allDivisions,
       coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits,
       count(DISTINCT storeId) AS sellingStores
FROM (SELECT * REPLACE (upper(trim(country, ' ')) AS country) FROM reported_sales)
GROUP BY year, CUBE (country, channel, division)
