WITH settled AS (
    SELECT * EXCLUDE (changeId) FROM live_changes
    UNION ALL
    SELECT * EXCLUDE (loadedAt) FROM sales ANTI JOIN sale_changes USING (saleId)
    WHERE saleId IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY saleId
        ORDER BY loadedAt DESC, netSales DESC, salesUnits DESC, storeId DESC, dateId DESC, productId DESC
    ) = 1
),
catalogue AS (
    SELECT productid AS productId, division, gender, category FROM latest_product_changes
    UNION ALL
    FROM first_products ANTI JOIN product_changes USING (productId)
),
weeks AS (
    SELECT year, division, gender, category, channel, weekNumber,
           count(*) AS salesRows, sum(netSales) AS netSales, sum(salesUnits)::DOUBLE AS salesUnits
    FROM settled JOIN report_days USING (dateId) JOIN catalogue USING (productId)
    JOIN (SELECT storeid, min(channel) AS channel FROM stores GROUP BY ALL) USING (storeId)
    GROUP BY ALL
)
SELECT upper(concat_ws('_', year, channel, division, gender, category)) AS uniqueKey,
       year, division, gender, category, channel, salesRows, [
           {'dataRowId': 'Net Sales', 'dataRow': [coalesce(amounts[w], 0) FOR w IN range(1, 53)]},
           {'dataRowId': 'Sales Units', 'dataRow': [coalesce(units[w], 0) FOR w IN range(1, 53)]}
       ] AS dataRows
FROM (
    SELECT year, division, gender, category, channel, sum(salesRows)::BIGINT AS salesRows,
           map_from_entries(list((weekNumber, netSales))) AS amounts,
           map_from_entries(list((weekNumber, salesUnits))) AS units
    FROM weeks GROUP BY ALL
)
