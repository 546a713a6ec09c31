SELECT *, CASE WHEN priorUnits > 0 THEN salesUnits / priorUnits END AS unitRatio
FROM (
    SELECT w.retailYear, w.retailWeek, channel, division, gender, category,
           coalesce(sum(s.netSales) FILTER (d.retailYear = w.retailYear), 0) AS netSales,
           coalesce(sum(s.salesUnits) FILTER (d.retailYear = w.retailYear), 0)::BIGINT AS salesUnits,
           coalesce(sum(s.netSales) FILTER (d.retailYear < w.retailYear), 0) AS priorNetSales,
           coalesce(sum(s.salesUnits) FILTER (d.retailYear < w.retailYear), 0)::BIGINT AS priorUnits
    FROM described_sales s
    JOIN retail_days d USING (dateId)
    JOIN (SELECT DISTINCT retailYear, retailWeek FROM retail_days) w
      ON w.retailWeek = d.retailWeek AND w.retailYear - d.retailYear IN (0, 1)
    GROUP BY ALL
)
