SELECT *, salesUnits / nullif(sum(salesUnits) OVER (PARTITION BY retailYear, season, division), 0) AS unitShare
FROM (
    SELECT retailYear, season, division, channel,
           coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits
    FROM described_sales JOIN retail_days USING (dateId)
    GROUP BY ALL
)
