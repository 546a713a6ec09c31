SELECT *, count(*) OVER same_sale AS copies,
       count(DISTINCT (netSales, salesUnits, storeId, dateId, productId)) OVER same_sale AS versions
FROM sales
WHERE saleId IS NOT NULL
WINDOW same_sale AS (PARTITION BY saleId)
QUALIFY row_number() OVER (
    same_sale ORDER BY loadedAt DESC, netSales DESC, salesUnits DESC, storeId DESC, dateId DESC, productId DESC
) = 1
