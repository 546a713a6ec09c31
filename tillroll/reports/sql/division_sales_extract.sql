SELECT saleId, netSales, salesUnits, storeId, dateId, productId
FROM sales
WHERE productId IN (SELECT productid FROM products WHERE division IN ('SHOES', 'GEAR'))
