WITH ranges AS (
    SELECT storeId, productId, count(*) OVER (PARTITION BY storeId) AS size
    FROM (SELECT DISTINCT storeId, productId FROM sales WHERE salesUnits > 0 AND productId IS NOT NULL)
), pairs AS (
    SELECT a.storeId, b.storeId AS neighbourId, count(*) AS sharedProducts,
           count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
    FROM ranges a JOIN ranges b ON a.productId = b.productId AND a.storeId <> b.storeId
    GROUP BY ALL
)
SELECT storeId, (row_number() OVER (PARTITION BY storeId ORDER BY similarity DESC, neighbourId))::INT AS position,
       neighbourId, sharedProducts, similarity
FROM pairs
QUALIFY position <= 5
