SELECT uniqueKey, year, division, gender, category, channel, [
    {'dataRowId': 'Net Sales', 'value': coalesce(sum(netSales), 0)},
    {'dataRowId': 'Sales Units', 'value': coalesce(sum(salesUnits), 0)::DOUBLE}
] AS dataRows
FROM reported_sales
GROUP BY ALL
