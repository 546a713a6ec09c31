WITH targets AS (
    SELECT productId, planYear, planId, retailWeek,
           coalesce(amountTargets[retailWeek], 0) AS amountTarget, coalesce(unitTargets[retailWeek], 0) AS unitTarget
    FROM plan_targets, range(1, 53) weeks(retailWeek)
), sold AS (
    SELECT productId, retailYear AS planYear, retailWeek, sum(netSales) AS amount, sum(salesUnits) AS units
    FROM sales JOIN retail_days USING (dateId)
    GROUP BY ALL
)
SELECT productId, planYear, planId, sum(amountTarget) AS plannedNetSales, coalesce(sum(amount), 0) AS actualNetSales,
       sum(unitTarget) AS plannedUnits, coalesce(sum(units), 0)::BIGINT AS actualUnits,
       sum(abs(unitTarget - coalesce(units, 0))) AS weeklyUnitGap
FROM targets LEFT JOIN sold USING (productId, planYear, retailWeek)
GROUP BY ALL
