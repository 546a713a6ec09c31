WITH neighbours AS (
    SELECT *,
           last_value(year IGNORE NULLS) OVER earlier AS yearBefore,
           first_value(year IGNORE NULLS) OVER later AS yearAfter,
           last_value(soundWeek IGNORE NULLS) OVER earlier AS weekBefore,
           first_value(soundWeek IGNORE NULLS) OVER later AS weekAfter
    FROM (SELECT *, CASE WHEN weekNumber BETWEEN 1 AND 13 THEN weekNumber END AS soundWeek FROM days)
    WINDOW earlier AS (ORDER BY dateId), later AS (ORDER BY dateId ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT d.dateId, year, weekNumber,
       CASE WHEN yearBefore = yearAfter THEN yearBefore END AS likelyYear,
       CASE WHEN weekBefore = weekAfter THEN weekBefore END AS likelyWeek,
       count(s.dateId) AS salesRows, coalesce(sum(s.netSales), 0) AS netSales
FROM neighbours d LEFT JOIN sales s ON s.dateId = d.dateId
WHERE year IS NULL OR soundWeek IS NULL
GROUP BY ALL
