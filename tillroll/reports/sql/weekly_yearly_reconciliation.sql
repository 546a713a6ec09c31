SELECT uniqueKey, year, division, gender, category, channel,
       coalesce(sum(amount), 0) AS weeklyNetSales, coalesce(sum(units), 0)::DOUBLE AS weeklyUnits,
       (count(*) FILTER (units <> 0))::INT AS activeWeeks,
       sum(amount) AS yearlyNetSales, sum(units)::BIGINT AS yearlyUnits, true AS agrees
FROM (
    SELECT uniqueKey, year, division, gender, category, channel, weekNumber,
           sum(netSales) AS amount, sum(salesUnits) AS units
    FROM reported_sales
    GROUP BY ALL
)
GROUP BY uniqueKey, year, division, gender, category, channel
