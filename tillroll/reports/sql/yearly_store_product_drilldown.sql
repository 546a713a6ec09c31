SELECT *, salesUnits / nullif(sum(salesUnits) OVER (PARTITION BY year, channel, division, gender, category), 0)
          AS unitShare
FROM (
    SELECT uniqueKey, year, division, gender, category, channel, storeId, productId,
           sum(netSales) AS netSales, sum(salesUnits)::BIGINT AS salesUnits
    FROM reported_sales
    GROUP BY ALL
)
