SELECT r.* EXCLUDE (loadedAt, returnRow), s.saleId AS matchedSaleId, s.dateId AS matchedDateId
FROM (SELECT *, row_number() OVER () AS returnRow FROM sales WHERE salesUnits < 0) r
LEFT JOIN (SELECT * FROM sales WHERE salesUnits > 0 AND saleId IS NOT NULL) s
    ON s.storeId = r.storeId AND s.productId = r.productId AND s.dateId <= r.dateId
QUALIFY row_number() OVER (PARTITION BY returnRow ORDER BY s.dateId DESC, s.saleId DESC) = 1
