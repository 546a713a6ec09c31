SELECT * FROM (
    SELECT saleId, netSales, salesUnits, storeId, dateId, productId,
           NOT EXISTS (SELECT 1 FROM days d WHERE d.dateId = s.dateId) AS unknownDate,
           NOT EXISTS (SELECT 1 FROM stores t WHERE t.storeid = s.storeId) AS unknownStore,
           NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = s.productId) AS unknownProduct
    FROM sales s
)
WHERE unknownDate OR unknownStore OR unknownProduct
