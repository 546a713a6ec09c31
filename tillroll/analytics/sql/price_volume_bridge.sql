WITH paired AS (
    SELECT y.year, division, productId,
           sum(netSales) FILTER (d.year = y.year) AS r, sum(salesUnits) FILTER (d.year = y.year) AS u,
           sum(netSales) FILTER (d.year < y.year) AS r0, sum(salesUnits) FILTER (d.year < y.year) AS u0
    FROM priced_sales
    JOIN report_days d USING (dateId) JOIN products USING (productId)
    JOIN comparable_years y ON y.year - d.year IN (0, 1)
    GROUP BY ALL
), effects AS (
    SELECT year, division, sum(r0) AS priorNetSales, sum(r) AS netSales,
           sum((u - u0) * r0 / u0) AS volumeEffect, sum(r - u * r0 / u0) AS priceEffect,
           sum(r) FILTER (r0 IS NULL) AS newEffect, sum(-r0) FILTER (r IS NULL) AS lostEffect
    FROM paired
    GROUP BY ALL
)
SELECT year, division, if(abs(COLUMNS('Sales|Effect')) > 0.000001, COLUMNS('Sales|Effect'), 0) FROM effects
