SELECT payment_id, day(payment_date)::INT AS day_of_month, month(payment_date)::INT AS month_number,
       quarter(payment_date)::INT AS quarter, year(payment_date)::INT AS year
FROM payments
