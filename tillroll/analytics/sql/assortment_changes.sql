SELECT storeId, year, count(*) FILTER (now AND earlier) AS keptProducts,
       count(*) FILTER (NOT earlier) AS addedProducts, count(*) FILTER (NOT now) AS droppedProducts
FROM (
    SELECT storeId, y.year, productId, bool_or(d.year = y.year) AS now, bool_or(d.year < y.year) AS earlier
    FROM sales JOIN report_days d USING (dateId) JOIN comparable_years y ON y.year - d.year IN (0, 1)
    WHERE salesUnits > 0 AND storeId IS NOT NULL AND productId IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
