WITH unambiguous AS (
    SELECT nullif(ltrim(trim(productid, ' '), '0'), '') AS stem, min(productid) AS knownId
    FROM export_products
    GROUP BY stem
    HAVING count(DISTINCT productid) = 1
)
SELECT productId AS writtenId, knownId AS productId, count(*) AS salesRows, coalesce(sum(netSales), 0) AS netSales
FROM (SELECT * FROM export_sales ANTI JOIN export_products USING (productId))
JOIN unambiguous ON stem = ltrim(trim(productId, ' '), '0')
GROUP BY ALL
