SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, dayname(day) AS day_of_week,
       day(day)::INT AS day_of_month, month(day)::INT AS month_number, monthname(day) AS month_name,
       quarter(day)::INT AS quarter, year(day)::INT AS year
FROM generate_series(DATE '2005-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
