WITH clean_stores AS (
    SELECT storeid, min(nullif(upper(trim(channel, ' ')), '')) AS channel FROM stores GROUP BY ALL
), clean_products AS (
    SELECT * FROM (SELECT productid, nullif(upper(trim(COLUMNS(* EXCLUDE productid), ' ')), '') FROM products)
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY division, gender, category) = 1
), placed AS (
    SELECT year, coalesce(division, 'UNKNOWN') AS division, coalesce(gender, 'UNKNOWN') AS gender,
           coalesce(category, 'UNKNOWN') AS category, coalesce(channel, 'UNKNOWN') AS channel, netSales, salesUnits
    FROM sales
    LEFT JOIN days USING (dateId) LEFT JOIN clean_stores USING (storeId) LEFT JOIN clean_products USING (productId)
)
SELECT upper(concat_ws('_', year, channel, division, gender, category)) AS uniqueKey,
       year, division, gender, category, channel, count(*) AS salesRows,
       coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits
FROM placed
GROUP BY ALL
