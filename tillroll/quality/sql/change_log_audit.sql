SELECT change_id AS changeId, change_type AS changeType, saleid AS saleId, storeid AS storeId, changed_at AS changedAt,
       lag(change_id) OVER sale AS previousChangeId,
       CASE WHEN lag(change_type) OVER sale = 'delete'
                THEN if(change_type = 'insert', 'insert_after_void', 'change_after_void')
            WHEN change_type = 'insert' AND (loaded OR row_number() OVER sale > 1) THEN 'repeated_insert'
            WHEN change_type <> 'insert' AND NOT loaded AND row_number() OVER sale = 1 THEN 'unknown_sale'
            WHEN changed_at = lag(changed_at) OVER sale THEN 'same_moment'
       END AS finding
FROM (SELECT DISTINCT *, EXISTS (SELECT 1 FROM sales WHERE sales.saleId = c.saleid) AS loaded FROM sale_changes c)
WINDOW sale AS (PARTITION BY saleid ORDER BY changed_at, change_id)
QUALIFY finding IS NOT NULL
