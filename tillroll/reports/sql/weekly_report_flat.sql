PIVOT (
    WITH grid AS (
        SELECT uniqueKey, year, division, gender, category, channel, 'W' || week AS weekTag,
               coalesce(sum(netSales) FILTER (weekNumber = week), 0) AS netSales,
               coalesce(sum(salesUnits) FILTER (weekNumber = week), 0)::BIGINT AS salesUnits
        FROM reported_sales, range(1, 53) weeks(week)
        GROUP BY ALL
    )
    SELECT uniqueKey, year, division, gender, category, channel,
           'Net Sales' AS dataRowId, weekTag, netSales AS value FROM grid
    UNION ALL
    SELECT uniqueKey, year, division, gender, category, channel, 'Sales Units', weekTag, salesUnits FROM grid
) ON weekTag IN (
    'W1', 'W2', 'W3', 'W4', 'W5', 'W6', 'W7', 'W8', 'W9', 'W10', 'W11', 'W12', 'W13', 'W14', 'W15', 'W16',
    'W17', 'W18', 'W19', 'W20', 'W21', 'W22', 'W23', 'W24', 'W25', 'W26', 'W27', 'W28', 'W29', 'W30', 'W31',
    'W32', 'W33', 'W34', 'W35', 'W36', 'W37', 'W38', 'W39', 'W40', 'W41', 'W42', 'W43', 'W44', 'W45', 'W46',
    'W47', 'W48', 'W49', 'W50', 'W51', 'W52'
) USING sum(value)
