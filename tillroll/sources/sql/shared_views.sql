WITH
sales AS (
    SELECT saleid AS saleId, netsales AS netSales, salesunits AS salesUnits, storeid AS storeId,
           dateid AS dateId, productid AS productId, loaded_at AS loadedAt
    FROM sale_history
),
priced_sales AS (SELECT * FROM sales WHERE netSales > 0 AND salesUnits > 0),
days AS (
    SELECT datekey AS dateId, datecalendarday AS dayOfMonth, datecalendaryear AS year, weeknumberofseason AS weekNumber
    FROM calendar_days
),
report_days AS (SELECT *, 'W' || weekNumber AS weekTag FROM days WHERE weekNumber BETWEEN 1 AND 52),
season_days AS (
    SELECT dateId, weekNumber, min(year) OVER () AS firstYear,
           count(*) FILTER (weekNumber < weekBefore) OVER (ORDER BY dateId) AS seasons,
           count(*) FILTER (weekNumber <> weekBefore) OVER (ORDER BY dateId) AS weeks
    FROM (SELECT *, lag(weekNumber) OVER (ORDER BY dateId) AS weekBefore FROM days WHERE weekNumber BETWEEN 1 AND 13)
),
retail_days AS (
    SELECT dateId, (seasons % 4 + 1)::INT AS season, (firstYear + seasons // 4)::INT AS retailYear,
           (13 * (seasons % 4) + weekNumber)::INT AS retailWeek, (weeks + 1)::INT AS weekIndex
    FROM season_days
),
comparable_years AS (SELECT DISTINCT year FROM days WHERE year - 1 IN (SELECT year FROM days)),
described_sales AS (
    SELECT sales.*, channel, country, division, gender, category
    FROM sales JOIN stores USING (storeId) JOIN products USING (productId)
),
reported_sales AS (
    SELECT *, upper(concat_ws('_', year, channel, division, gender, category)) AS uniqueKey
    FROM described_sales JOIN report_days USING (dateId)
),
first_products AS (
    SELECT productid AS productId, division, gender, category
    FROM products
    WHERE productid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY division, gender, category) = 1
),
latest_product_changes AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY changed_at DESC, change_id DESC) = 1
),
live_changes AS (
    SELECT saleid AS saleId, netsales AS netSales, salesunits AS salesUnits, storeid AS storeId,
           dateid AS dateId, productid AS productId, change_id AS changeId
    FROM sale_changes
    QUALIFY row_number() OVER (PARTITION BY saleid ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
),
corrected_sales AS (
    SELECT * FROM live_changes
    UNION ALL
    SELECT * EXCLUDE (loadedAt), NULL FROM sales ANTI JOIN sale_changes USING (saleId)
),
current_plans AS (
    SELECT productid AS productId, plan_year AS planYear, plan_id AS planId,
           [r.datarow FOR r IN datarows IF r.datarowid = 'Net Sales'][1] AS amounts,
           [r.datarow FOR r IN datarows IF r.datarowid = 'Sales Units'][1] AS units
    FROM product_plans
    QUALIFY row_number() OVER (PARTITION BY productid, plan_year ORDER BY submitted_at DESC, plan_id DESC) = 1
),
plan_targets AS (
    SELECT productId, planYear, planId, amountTargets, unitTargets
    FROM current_plans
    JOIN (SELECT planId, [*COLUMNS('^w')] AS amountTargets
          FROM (SELECT planId, amounts.* FROM current_plans)) USING (planId)
    JOIN (SELECT planId, [*COLUMNS('^w')] AS unitTargets
          FROM (SELECT planId, units.* FROM current_plans)) USING (planId)
),
export_sales AS (
    SELECT CASE WHEN regexp_full_match(r.saleid, ' *[+-]?[0-9]+ *') THEN try_cast(r.saleid AS BIGINT) END AS saleId,
           CASE WHEN regexp_full_match(r.netsales, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(r.netsales AS DOUBLE)) THEN try_cast(r.netsales AS DOUBLE) END AS netSales,
           CASE WHEN regexp_full_match(r.salesunits, ' *[+-]?[0-9]+ *') THEN try_cast(r.salesunits AS INT) END
               AS salesUnits,
           CASE WHEN regexp_full_match(r.storeid, ' *[+-]?[0-9]+ *') THEN try_cast(r.storeid AS BIGINT) END AS storeId,
           CASE WHEN regexp_full_match(r.dateid, ' *[+-]?[0-9]+ *') THEN try_cast(r.dateid AS BIGINT) END AS dateId,
           nullif(r.productid, '') AS productId, r AS original
    FROM raw_sales r
),
export_days AS (
    SELECT CASE WHEN regexp_full_match(datekey, ' *[+-]?[0-9]+ *') THEN try_cast(datekey AS BIGINT) END AS dateId,
           CASE WHEN regexp_full_match(datecalendarday, ' *[+-]?[0-9]+ *') THEN try_cast(datecalendarday AS INT) END
               AS dayOfMonth,
           CASE WHEN regexp_full_match(datecalendaryear, ' *[+-]?[0-9]+ *') THEN try_cast(datecalendaryear AS INT) END
               AS year,
           CASE WHEN regexp_full_match(weeknumberofseason, ' *[+-]?[0-9]+ *')
                THEN try_cast(weeknumberofseason AS INT) END AS weekNumber,
           r AS original
    FROM raw_calendar r
),
export_stores AS (
    SELECT CASE WHEN regexp_full_match(r.storeid, ' *[+-]?[0-9]+ *') THEN try_cast(r.storeid AS BIGINT) END AS storeId,
           nullif(r.channel, '') AS channel, nullif(r.country, '') AS country, r AS original
    FROM raw_stores r
),
export_products AS (SELECT nullif(COLUMNS(*), '') FROM products),
reported_exports AS (
    SELECT productId, netSales, salesUnits, year, weekNumber, channel, division, gender, category,
           upper(concat_ws('_', year, channel, division, gender, category)) AS uniqueKey
    FROM export_sales
    JOIN export_days USING (dateId) JOIN export_stores USING (storeId) JOIN export_products USING (productId)
    WHERE weekNumber BETWEEN 1 AND 52
)
