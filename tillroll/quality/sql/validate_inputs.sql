WITH counts AS (
    SELECT 'raw_sales' AS tableName, count(*) AS totalRows, MAP {
        'missing_key': count(*) FILTER (saleId IS NULL),
        'repeated_key': count(*) FILTER (copies > 1),
        'bad_number': count(*) FILTER (
            (saleId IS NULL AND original.saleid <> '') OR (netSales IS NULL AND original.netsales <> '')
            OR (salesUnits IS NULL AND original.salesunits <> '') OR (storeId IS NULL AND original.storeid <> '')
            OR (dateId IS NULL AND original.dateid <> '')
        ),
        'missing_measure': count(*) FILTER (netSales IS NULL OR salesUnits IS NULL),
        'unknown_date': count(*) FILTER (NOT EXISTS (FROM export_days d WHERE d.dateId = s.dateId)),
        'unknown_store': count(*) FILTER (NOT EXISTS (FROM export_stores t WHERE t.storeId = s.storeId)),
        'unknown_product': count(*) FILTER (NOT EXISTS (FROM export_products p WHERE p.productid = s.productId))
    } AS failures
    FROM (SELECT *, count(saleId) OVER (PARTITION BY saleId) AS copies FROM export_sales) s
    UNION ALL
    SELECT 'raw_calendar', count(*), MAP {
        'missing_key': count(*) FILTER (dateId IS NULL),
        'repeated_key': count(*) FILTER (copies > 1),
        'bad_number': count(*) FILTER (
            (dateId IS NULL AND original.datekey <> '') OR (year IS NULL AND original.datecalendaryear <> '')
            OR (dayOfMonth IS NULL AND original.datecalendarday <> '')
            OR (weekNumber IS NULL AND original.weeknumberofseason <> '')
        ),
        'bad_week': count(*) FILTER (weekNumber IS NULL OR weekNumber NOT BETWEEN 1 AND 52),
        'missing_year': count(*) FILTER (year IS NULL)
    }
    FROM (SELECT *, count(dateId) OVER (PARTITION BY dateId) AS copies FROM export_days)
    UNION ALL
    SELECT 'raw_stores', count(*), MAP {
        'missing_key': count(*) FILTER (storeId IS NULL),
        'repeated_key': count(*) FILTER (copies > 1),
        'bad_number': count(*) FILTER (storeId IS NULL AND original.storeid <> ''),
        'missing_attribute': count(*) FILTER (channel IS NULL OR country IS NULL),
        'untrimmed_attribute': count(*) FILTER (channel <> trim(channel, ' ') OR country <> trim(country, ' '))
    }
    FROM (SELECT *, count(storeId) OVER (PARTITION BY storeId) AS copies FROM export_stores)
    UNION ALL
    SELECT 'products', count(*), MAP {
        'missing_key': count(*) FILTER (productid IS NULL),
        'repeated_key': count(*) FILTER (copies > 1),
        'missing_attribute': count(*) FILTER (division IS NULL OR gender IS NULL OR category IS NULL),
        'untrimmed_attribute': count(*) FILTER (
            division <> trim(division, ' ') OR gender <> trim(gender, ' ') OR category <> trim(category, ' ')
        )
    }
    FROM (SELECT *, count(productid) OVER (PARTITION BY productid) AS copies FROM export_products)
)
SELECT tableName, unnest(map_keys(failures)) AS checkName, unnest(map_values(failures)) AS failedRows, totalRows
FROM counts
