WITH sides AS (
    SELECT * EXCLUDE (loadedAt), false AS corrected FROM sales
    UNION ALL
    SELECT * EXCLUDE (changeId), true FROM corrected_sales
)
SELECT year, channel, division, gender, category, weekTag,
       round(coalesce(sum(netSales) FILTER (NOT corrected), 0), 2) AS netSalesBefore,
       round(coalesce(sum(netSales) FILTER (corrected), 0), 2) AS netSalesAfter,
       coalesce(sum(salesUnits) FILTER (NOT corrected), 0)::BIGINT AS unitsBefore,
       coalesce(sum(salesUnits) FILTER (corrected), 0)::BIGINT AS unitsAfter
FROM sides JOIN report_days USING (dateId) JOIN stores USING (storeId) JOIN products USING (productId)
GROUP BY ALL
HAVING netSalesBefore <> netSalesAfter OR unitsBefore <> unitsAfter
