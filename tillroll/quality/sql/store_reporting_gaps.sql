WITH active AS (
    SELECT DISTINCT storeId, dateId FROM sales JOIN days USING (dateId) SEMI JOIN stores USING (storeId)
), spans AS (
    SELECT storeId, dateId AS since, lead(dateId) OVER (PARTITION BY storeId ORDER BY dateId) AS until FROM active
)
SELECT storeId, min(dateId) AS firstDateId, max(dateId) AS lastDateId, count(*)::INT AS silentDays
FROM spans JOIN days ON dateId > since AND dateId < until
GROUP BY storeId, since
HAVING count(*) >= 7
