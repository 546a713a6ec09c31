SELECT uniqueKey, year, division, gender, category, channel, count(*) OVER same_key AS sharedBy,
       if(count(DISTINCT (year, upper(channel), upper(division), upper(gender), upper(category))) OVER same_key = 1,
          'case', 'structure') AS cause,
       netSales
FROM (
    SELECT uniqueKey, year, division, gender, category, channel, coalesce(sum(netSales), 0) AS netSales
    FROM reported_sales GROUP BY ALL
)
WINDOW same_key AS (PARTITION BY uniqueKey)
QUALIFY sharedBy > 1
