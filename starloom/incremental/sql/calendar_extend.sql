WITH years AS (
    SELECT unnest([year(rental_date), year(return_date)]) AS year FROM rentals
    UNION SELECT year(payment_date) FROM payments
    UNION SELECT unnest([2005, 2026])
), days AS (
    SELECT unnest(generate_series(make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY)) AS day
    FROM years
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, dayname(day) AS day_of_week,
       day(day)::INT AS day_of_month, month(day)::INT AS month_number, monthname(day) AS month_name,
       quarter(day)::INT AS quarter, year(day)::INT AS year, year(day) NOT BETWEEN 2005 AND 2026 AS added
FROM days
