WITH priced AS (
    SELECT *, round(netSales * 100)::BIGINT // salesUnits AS price FROM priced_sales
), regular AS (
    SELECT productId, price AS regularPrice FROM priced
    GROUP BY productId, price
    QUALIFY row_number() OVER (PARTITION BY productId ORDER BY count(*) DESC, price DESC) = 1
)
SELECT year, channel, division, sum(s.salesUnits)::BIGINT AS salesUnits,
       sum(if(price < regularPrice, s.salesUnits, 0))::BIGINT AS markdownUnits,
       sum(greatest(regularPrice - price, 0) * s.salesUnits) / 100 AS markdownAmount
FROM priced s
JOIN regular USING (productId)
JOIN report_days USING (dateId) JOIN stores USING (storeId) JOIN products USING (productId)
GROUP BY ALL
