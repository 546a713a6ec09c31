WITH levels AS (
    SELECT (5 - bit_count(grouping(year, channel, division, gender, category)))::INT AS depth,
           year, channel, division, gender, category,
           coalesce(sum(netSales), 0) AS netSales, coalesce(sum(salesUnits), 0)::BIGINT AS salesUnits,
           count(DISTINCT productId) AS products
    FROM reported_sales
    GROUP BY ROLLUP (year, channel, division, gender, category)
    HAVING count(*) > 0
), paths AS (
    SELECT *, [year::VARCHAR, channel, division, gender, category][1:depth] AS path FROM levels
)
SELECT child.* EXCLUDE (path), child.salesUnits / nullif(parent.salesUnits, 0) AS unitShare
FROM paths child
LEFT JOIN paths parent
    ON parent.depth = child.depth - 1 AND parent.path IS NOT DISTINCT FROM child.path[1:child.depth - 1]
