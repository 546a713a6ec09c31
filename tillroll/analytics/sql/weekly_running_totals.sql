WITH sold AS (
    SELECT retailYear, channel, division, gender, category, retailWeek AS soldIn,
           sum(netSales) AS amount, sum(salesUnits) AS units
    FROM described_sales JOIN retail_days USING (dateId)
    GROUP BY ALL
)
SELECT retailYear, channel, division, gender, category, week::INT AS retailWeek,
       coalesce(sum(amount) FILTER (soldIn = week), 0) AS netSales,
       coalesce(sum(units) FILTER (soldIn = week), 0)::BIGINT AS salesUnits,
       coalesce(sum(amount) FILTER (soldIn <= week), 0) AS netSalesToDate,
       coalesce(sum(units) FILTER (soldIn <= week), 0)::BIGINT AS unitsToDate,
       coalesce(sum(amount / least(week, 4)) FILTER (soldIn BETWEEN week - 3 AND week), 0) AS fourWeekAverage
FROM sold, range(1, 53) weeks(week)
GROUP BY ALL
