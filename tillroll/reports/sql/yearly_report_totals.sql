SELECT uniqueKey, division, gender, category, channel, year,
       sum(netSales) AS "Net Sales", sum(salesUnits)::BIGINT AS "Sales (Units)"
FROM reported_sales
GROUP BY ALL
