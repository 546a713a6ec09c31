SELECT saleId, netSales, salesUnits, storeId, dateId, productId,
       dayOfMonth, year, weekTag, channel, country, division, gender, category, uniqueKey
FROM reported_sales
