WITH states AS (
    SELECT productid AS productId, division, gender, category, changed_at AS validFrom
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY productid, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT *, NULL FROM first_products
), starts AS (
    SELECT * FROM states
    QUALIFY [division, gender, category] IS DISTINCT FROM
        lag([division, gender, category]) OVER (PARTITION BY productId ORDER BY validFrom NULLS FIRST)
)
SELECT productId, (row_number() OVER history)::INT AS version, division, gender, category,
       validFrom, lead(validFrom) OVER history AS validTo
FROM starts
WINDOW history AS (PARTITION BY productId ORDER BY validFrom NULLS FIRST)
