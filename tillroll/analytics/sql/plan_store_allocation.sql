WITH quotas AS (
    SELECT *, planned * soldUnits // sum(soldUnits) OVER same_plan AS quota,
           planned * soldUnits % sum(soldUnits) OVER same_plan AS remainder
    FROM (SELECT productId, planYear, floor(list_sum(unitTargets))::HUGEINT AS planned FROM plan_targets)
    JOIN (
        SELECT productId, storeId, sum(salesUnits)::BIGINT AS soldUnits
        FROM sales WHERE salesUnits > 0 AND storeId IS NOT NULL GROUP BY ALL
    ) USING (productId)
    WHERE planned > 0
    WINDOW same_plan AS (PARTITION BY productId, planYear)
)
SELECT productId, planYear, storeId, soldUnits, (quota + (
    row_number() OVER (same_plan ORDER BY remainder DESC, storeId) <= planned - sum(quota) OVER same_plan
)::INT)::BIGINT AS allocatedUnits
FROM quotas
WINDOW same_plan AS (PARTITION BY productId, planYear)
