WITH RECURSIVE links AS (
    SELECT productid AS node, replaced_by AS next FROM latest_product_changes WHERE replaced_by IS NOT NULL
), walks(productId, visited, here) AS (
    SELECT DISTINCT productId, []::VARCHAR[], productId FROM sales WHERE productId IS NOT NULL
    UNION ALL
    SELECT productId, list_append(visited, here), next FROM walks JOIN links ON node = here
    WHERE NOT list_contains(visited, here)
), ends AS (
    SELECT productId, list_contains(visited, here) AS reachesLoop,
           if(reachesLoop, list_min(visited[list_position(visited, here):]), here) AS finalProductId
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY productId ORDER BY len(visited) DESC) = 1
)
SELECT productId, finalProductId, reachesLoop, netSales,
       sum(netSales) OVER (PARTITION BY finalProductId) AS lineNetSales
FROM ends JOIN (SELECT productId, coalesce(sum(netSales), 0) AS netSales FROM sales GROUP BY ALL) USING (productId)
