SELECT 'store' AS dimension, k.storeid AS storeId, NULL::VARCHAR AS productId, copies, variants,
       count(loadedAt) AS salesRows, coalesce(sum(netSales * (copies - 1)), 0) AS extraNetSales
FROM (SELECT storeid, count(storeid) AS copies, count(DISTINCT stores) AS variants FROM stores GROUP BY ALL) k
LEFT JOIN sales s ON s.storeId = k.storeid
WHERE copies > 1
GROUP BY ALL
UNION ALL
SELECT 'product', NULL, k.productid, copies, variants, count(loadedAt), coalesce(sum(netSales * (copies - 1)), 0)
FROM (SELECT productid, count(productid) AS copies, count(DISTINCT products) AS variants FROM products GROUP BY ALL) k
LEFT JOIN sales s ON s.productId = k.productid
WHERE copies > 1
GROUP BY ALL
