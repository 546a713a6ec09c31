SELECT saleId, netSales, salesUnits, storeId, dateId, productId FROM export_sales
