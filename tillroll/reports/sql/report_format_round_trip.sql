WITH report AS (
    SELECT uniqueKey, sum(netSales) AS amount, sum(salesUnits) AS units
    FROM reported_sales
    GROUP BY uniqueKey, year, division, gender, category, channel
)
SELECT unnest(['Weekly', 'Weekly', 'Weekly', 'Yearly', 'Yearly', 'Yearly', 'Yearly']) AS granularity,
       unnest(['json', 'parquet', 'orc', 'json', 'parquet', 'orc', 'csv']) AS format,
       count(*) AS reportRows, count(DISTINCT uniqueKey) AS distinctKeys,
       coalesce(sum(length(uniqueKey)), 0)::BIGINT AS keyCharacters,
       coalesce(sum(amount), 0) AS netSales, coalesce(sum(units), 0)::BIGINT AS salesUnits
FROM report
