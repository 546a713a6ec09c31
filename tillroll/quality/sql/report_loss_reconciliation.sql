WITH fated AS (
    SELECT netSales, salesUnits, storeRows * productRows AS matches, CASE
        WHEN d.dateId IS NULL THEN 'unknown_date'
        WHEN weekNumber IS NULL OR weekNumber NOT BETWEEN 1 AND 52 THEN 'bad_week'
        WHEN storeRows IS NULL THEN 'unknown_store'
        WHEN productRows IS NULL THEN 'unknown_product'
        ELSE 'reported'
    END AS fate
    FROM sales s
    LEFT JOIN days d ON d.dateId = s.dateId
    LEFT JOIN (SELECT storeid, count(*) AS storeRows FROM stores GROUP BY ALL) USING (storeId)
    LEFT JOIN (SELECT productid, count(*) AS productRows FROM products GROUP BY ALL) USING (productId)
), counted AS (
    SELECT fate, netSales, salesUnits, 1 AS repeat FROM fated
    UNION ALL
    SELECT 'multiplied', netSales, salesUnits, unnest(range(1, matches)) FROM fated WHERE fate = 'reported'
)
SELECT fate, count(repeat) AS salesRows,
       coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits
FROM unnest(['unknown_date', 'bad_week', 'unknown_store', 'unknown_product', 'reported', 'multiplied']) fates(fate)
LEFT JOIN counted USING (fate)
GROUP BY ALL
