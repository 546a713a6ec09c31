WITH dates AS (
    SELECT dateId, year, make_date(min(year) OVER (), 1, 1) + (row_number() OVER (ORDER BY dateId) - 1)::INT AS saleDate
    FROM days
), lags AS (
    SELECT storeId, year, netSales, (make_timestamp(epoch_us(loadedAt))::DATE - saleDate)::INT AS lagDays
    FROM sales JOIN dates USING (dateId)
    WHERE storeId IS NOT NULL
)
SELECT storeId, year, count(*) AS salesRows, count(*) FILTER (lagDays > 1) AS lateRows,
       coalesce(sum(netSales) FILTER (lagDays > 1), 0) AS lateNetSales,
       list(lagDays ORDER BY lagDays)[(99 * count(*) + 99) // 100] AS p99LagDays, max(lagDays) AS maxLagDays
FROM lags
GROUP BY ALL
