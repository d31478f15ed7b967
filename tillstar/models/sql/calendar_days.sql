-- The default calendar.
SELECT date_day, year(date_day) AS year, month(date_day) AS month, day(date_day) AS day_of_month,
       quarter(date_day) AS quarter, dayname(date_day) AS day_name, monthname(date_day) AS month_name,
       isodow(date_day) >= 6 AS is_weekend
FROM range(TIMESTAMP '2025-12-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS days (date_day)
