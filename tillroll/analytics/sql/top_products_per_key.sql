SELECT year, channel, division, gender, category, (row_number() OVER best_first)::INT AS position,
       productId, netSales, salesUnits
FROM (
    SELECT year, channel, division, gender, category, productId,
           round(coalesce(sum(netSales), 0), 2) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits
    FROM reported_sales
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY year, channel, division, gender, category ORDER BY netSales DESC, productId)
QUALIFY position <= 5
