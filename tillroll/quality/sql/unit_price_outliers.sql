SELECT saleId, netSales, salesUnits, storeId, dateId, productId,
       netSales / salesUnits AS unitPrice, median(netSales / salesUnits) OVER same_product AS medianPrice
FROM priced_sales
WHERE productId IS NOT NULL
WINDOW same_product AS (PARTITION BY productId)
QUALIFY count(*) OVER same_product >= 5 AND (unitPrice > medianPrice * 10 OR unitPrice < medianPrice / 10)
