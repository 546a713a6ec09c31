SELECT storeId, year, weekTag, productId, sum(netSales) AS netSales, sum(salesUnits)::BIGINT AS salesUnits
FROM sales JOIN report_days USING (dateId)
GROUP BY ALL
