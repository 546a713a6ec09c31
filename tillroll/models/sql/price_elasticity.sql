WITH centred AS (
    SELECT productId, ln(netSales / salesUnits) - avg(ln(netSales / salesUnits)) OVER same_product AS x,
           ln(salesUnits) - avg(ln(salesUnits)) OVER same_product AS y
    FROM priced_sales
    WINDOW same_product AS (PARTITION BY productId)
)
SELECT category, count(DISTINCT productId) AS products, count(*) AS salesRows,
       CASE WHEN sum(x * x) >= 0.000001 THEN round(sum(x * y) / sum(x * x), 8) END AS elasticity
FROM centred JOIN (SELECT DISTINCT productid, category FROM products) USING (productId)
GROUP BY ALL
