WITH full_years AS (
    SELECT storeId, retailYear, coalesce(sum(netSales), 0) AS amount
    FROM sales JOIN retail_days USING (dateId)
    GROUP BY ALL
    HAVING count(DISTINCT season) = 4
)
SELECT later.retailYear, channel, count(*) AS comparableStores,
       sum(later.amount) AS netSales, sum(earlier.amount) AS priorNetSales,
       CASE WHEN sum(earlier.amount) >= 0.005 THEN sum(later.amount) / sum(earlier.amount) END AS salesRatio
FROM full_years later
JOIN full_years earlier ON earlier.storeId = later.storeId AND earlier.retailYear = later.retailYear - 1
JOIN (SELECT DISTINCT storeid, channel FROM stores) t ON t.storeid = later.storeId
GROUP BY ALL
