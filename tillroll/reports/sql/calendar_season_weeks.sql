SELECT days.*, season, retailYear, retailWeek, 'W' || retailWeek AS weekTag
FROM days LEFT JOIN retail_days USING (dateId)
