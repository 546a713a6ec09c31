WITH revenue AS (
    SELECT year, productId, round(sum(netSales) * 100)::BIGINT AS cents
    FROM sales JOIN report_days USING (dateId)
    WHERE year IS NOT NULL AND productId IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(cents) OVER best_first AS soFar,
           sum(cents) OVER (PARTITION BY year) AS whole
    FROM revenue
    WHERE cents > 0
    WINDOW best_first AS (PARTITION BY year ORDER BY cents DESC, productId)
)
SELECT year, productId, cents / 100 AS netSales, position, soFar / whole AS cumulativeShare,
       CASE WHEN (soFar - cents) * 100 < whole * 80 THEN 'A'
            WHEN (soFar - cents) * 100 < whole * 95 THEN 'B' ELSE 'C' END
           AS abcClass
FROM ranked
