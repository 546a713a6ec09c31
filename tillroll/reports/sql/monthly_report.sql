WITH month_days AS (
    SELECT dateId, year,
           1 + count(*) FILTER (dayOfMonth < dayBefore) OVER (PARTITION BY year ORDER BY dateId) AS saleMonth
    FROM (
        SELECT *, lag(dayOfMonth) OVER (PARTITION BY year ORDER BY dateId) AS dayBefore
        FROM days WHERE year IS NOT NULL AND dayOfMonth IS NOT NULL
    )
)
SELECT upper(concat_ws('_', year, channel, division, gender, category)) AS uniqueKey,
       year, division, gender, category, channel, month::INT AS month,
       coalesce(sum(netSales) FILTER (saleMonth = month), 0) AS netSales,
       coalesce(sum(salesUnits) FILTER (saleMonth = month), 0)::BIGINT AS salesUnits
FROM described_sales JOIN month_days USING (dateId), range(1, 13) months(month)
WHERE saleMonth <= 12
GROUP BY ALL
