WITH spellings AS (
    SELECT attribute, spelling, count(*) AS dimensionRows
    FROM (
        SELECT attribute, spelling FROM stores UNPIVOT (spelling FOR attribute IN (channel, country))
        UNION ALL
        SELECT attribute, spelling FROM products UNPIVOT (spelling FOR attribute IN (division, gender, category))
    )
    WHERE trim(spelling, ' ') <> ''
    GROUP BY ALL
)
SELECT attribute, spelling, first(spelling) OVER by_use AS usualSpelling, dimensionRows
FROM spellings
WINDOW by_use AS (PARTITION BY attribute, upper(trim(spelling, ' ')) ORDER BY dimensionRows DESC, spelling)
QUALIFY spelling <> usualSpelling
