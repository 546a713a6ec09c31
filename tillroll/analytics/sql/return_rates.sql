SELECT year, channel, division, gender, category,
       coalesce(sum(netSales) FILTER (salesUnits > 0), 0) AS grossSales,
       coalesce(-sum(netSales) FILTER (salesUnits < 0), 0) AS refunds,
       coalesce(sum(salesUnits) FILTER (salesUnits > 0), 0)::BIGINT AS soldUnits,
       coalesce(-sum(salesUnits) FILTER (salesUnits < 0), 0)::BIGINT AS returnedUnits,
       returnedUnits / nullif(soldUnits, 0) AS returnRate
FROM reported_sales
GROUP BY year, channel, division, gender, category
