WITH cores AS (
    SELECT ltrim(trim(productid, ' '), '0') AS core, count(DISTINCT productid) AS ids, min(productid) AS meant
    FROM products WHERE regexp_full_match(productid, ' *[0-9]+ *') GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN productId IS NULL THEN 'missing'
                   WHEN productId IN (SELECT p.productid FROM products p) THEN 'known'
                   WHEN ids = 1 THEN 'repaired' WHEN ids > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome
    FROM export_sales
    LEFT JOIN cores ON regexp_full_match(productId, ' *[0-9]+ *') AND core = ltrim(trim(productId, ' '), '0')
)
SELECT saleId, netSales, salesUnits, storeId, dateId, if(outcome = 'repaired', meant, productId) AS productId,
       original.productid AS exportedProductId, outcome
FROM judged
