SELECT uniqueKey, division, gender, category, channel, year, [
    {'rowId': 'Net Sales', 'dataRow': [coalesce(amounts[w], 0) FOR w IN range(1, 53)]},
    {'rowId': 'Sales Units', 'dataRow': [coalesce(units[w], 0)::DOUBLE FOR w IN range(1, 53)]}
] AS dataRows
FROM (
    SELECT uniqueKey, year, division, gender, category, channel,
           map_from_entries(list((weekNumber, netSales))) AS amounts,
           map_from_entries(list((weekNumber, salesUnits))) AS units
    FROM (
        SELECT uniqueKey, year, division, gender, category, channel, weekNumber,
               sum(netSales) AS netSales, sum(salesUnits)::BIGINT AS salesUnits
        FROM (
            SELECT * REPLACE (concat_ws('_', year, channel, division, gender, category) AS uniqueKey)
            FROM (
                SELECT * REPLACE ('RY' || right('0' || abs(year), 2) AS year, upper(channel) AS channel,
                                  upper(division) AS division, upper(gender) AS gender, upper(category) AS category)
                FROM reported_sales
            )
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
