WITH placed AS (
    SELECT *, (rank() OVER (PARTITION BY year, channel ORDER BY netSales DESC))::INT AS place
    FROM (
        SELECT year, channel, storeId, round(coalesce(sum(netSales), 0), 2) AS netSales
        FROM sales JOIN report_days USING (dateId) JOIN (SELECT DISTINCT storeid, channel FROM stores) USING (storeId)
        WHERE year IS NOT NULL
        GROUP BY ALL
    )
)
SELECT later.*, earlier.place AS priorPlace
FROM placed later
LEFT JOIN placed earlier ON earlier.storeId = later.storeId AND earlier.year = later.year - 1
    AND earlier.channel IS NOT DISTINCT FROM later.channel
