WITH states AS (
    SELECT productid, division, gender, category, changed_at, change_id FROM product_changes
    UNION ALL
    SELECT *, NULL, NULL FROM first_products
), classified AS (
    SELECT *
    FROM (SELECT *, row_number() OVER () AS saleRow FROM sales JOIN report_days USING (dateId))
    JOIN states USING (productId)
    WHERE changed_at IS NULL OR changed_at <= loadedAt
    QUALIFY row_number() OVER (PARTITION BY saleRow ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT year, division, gender, category,
       coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits,
       count(change_id) AS changedRows
FROM classified
GROUP BY ALL
