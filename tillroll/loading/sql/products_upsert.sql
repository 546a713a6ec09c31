SELECT productid AS productId, division, gender, category, replaced_by AS replacedBy, changed_at AS changedAt,
       if(productid IN (SELECT productId FROM first_products), 'updated', 'inserted') AS origin
FROM latest_product_changes
UNION ALL
SELECT *, NULL, NULL, 'kept' FROM first_products ANTI JOIN product_changes USING (productId)
