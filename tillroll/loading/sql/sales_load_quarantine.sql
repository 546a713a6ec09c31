SELECT saleId, netSales, salesUnits, storeId, dateId, productId, CASE
    WHEN lower(original.saleid) = 'saleid' THEN 'header'
    WHEN (saleId IS NULL AND original.saleid <> '') OR (netSales IS NULL AND original.netsales <> '')
        OR (salesUnits IS NULL AND original.salesunits <> '') OR (storeId IS NULL AND original.storeid <> '')
        OR (dateId IS NULL AND original.dateid <> '') THEN 'bad_number'
    WHEN saleId IS NULL OR storeId IS NULL OR dateId IS NULL OR productId IS NULL THEN 'missing_key'
END AS reason
FROM export_sales
